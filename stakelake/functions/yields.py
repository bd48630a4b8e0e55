"""Annualised yields of a validator for one era, as fractions without compounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One era per day.
ERAS_PER_YEAR = 365


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def staking_apr(rewards="validator_staking_rewards", total="validator_total",
                eras_per_year: int = ERAS_PER_YEAR) -> Column:
    """Gross yield: eras_per_year * rewards / total; NULL on a NULL input or zero stake."""
    return F.try_divide(F.lit(float(eras_per_year)) * _col(rewards), _col(total))


def effective_apr(rewards="validator_staking_rewards", total="validator_total",
                  commission="validator_commission", eras_per_year: int = ERAS_PER_YEAR) -> Column:
    """Yield after commission: eras_per_year * (1 - commission) * rewards / total."""
    return F.try_divide(
        F.lit(float(eras_per_year)) * (1 - _col(commission)) * _col(rewards), _col(total)
    )


def normalized_apr(era_avg="avg_validator_staking_rewards", total="validator_total",
                   commission="validator_commission", rewards="validator_staking_rewards",
                   eras_per_year: int = ERAS_PER_YEAR) -> Column:
    """Yield after commission at the era's average reward.

    NULL when the validator's own reward is NULL, although the formula does
    not use it: an unpaid validator gets no normalized yield.
    """
    value = F.try_divide(
        F.lit(float(eras_per_year)) * (1 - _col(commission)) * _col(era_avg), _col(total)
    )
    return F.when(_col(rewards).isNotNull(), value)
