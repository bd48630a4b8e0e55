"""Dashboard outputs over the hand-worked mart and a ranking mart."""

import datetime as dt
import math

import pytest

from stakelake.operators import reports
from stakelake.operators.validators import build_mart
from tests.fixtures import mart_df, ranking_rows, raw_df, two_eras_rows


@pytest.fixture(scope="module")
def mart(spark):
    return build_mart(raw_df(spark, two_eras_rows())).cache()


def test_bounds_and_stake(mart):
    b = reports.date_bounds(mart).first()
    assert (b["min_date"], b["max_date"]) == (dt.date(2024, 3, 31), dt.date(2024, 4, 1))
    trend = {r["era"]: r["avg_total_stake"] for r in reports.avg_stake_trend(mart).collect()}
    assert math.isclose(trend[100], 3500 / 3) and trend[101] == 2500
    day = {r["era"]: r["avg_total_stake"] for r in reports.avg_stake_snapshot(mart, dt.date(2024, 4, 1)).collect()}
    assert day == {101: 2500.0}


def test_activity_counts(mart):
    got = {r["date"]: (r["active_cnt"], r["inactive_cnt"]) for r in reports.active_inactive_by_date(mart).collect()}
    assert got == {dt.date(2024, 3, 31): (3, 3), dt.date(2024, 4, 1): (2, 1)}


def test_rewards_and_shares(mart):
    totals = {r["validator"]: r["total_rewards"] for r in reports.rewards_by_validator(mart).collect()}
    assert totals == {"VALAA1": 3.0, "VALAA2": 13.0, "VALDD4": 9.0}
    shares = reports.reward_share_pct(mart, 2).collect()
    got = [(r["label"], r["total_rewards"], round(r["share_pct"], 9)) for r in shares]
    assert sorted(got) == sorted([("VALAA", 13.0, 52.0), ("VALDD", 9.0, 36.0), ("Other", 3.0, 12.0)])
    all_top = reports.top_rewards_with_other(mart, 10).collect()
    assert len(all_top) == 4 and [r["total_rewards"] for r in all_top if r["label"] == "Other"] == [0.0]
    assert sum(1 for r in all_top if r["label"] == "VALAA") == 2


def test_commission_tables(mart):
    top = [(r["validator"], r["validator_commission"]) for r in reports.top_commission(mart, 2).orderBy("position").collect()]
    assert top == [("VALCC3", 1.0), ("VALAA2", 0.5)]
    bottom = [(r["validator"], r["validator_commission"]) for r in reports.bottom_commission(mart, 4).orderBy("position").collect()]
    assert bottom == [("VALAA2", 0.0), ("VALDD4", 0.05), ("VALAA1", 0.1), ("VALAA1", 0.1)]
    assert reports.commission_rows(mart).count() == 6
    assert reports.nominators_vs_stake(mart).count() == 9


def test_normalized_ranking_with_other(mart):
    rows = reports.top_normalized_apr_with_other(mart, 1).collect()
    got = {r["label"]: r["validator_normalized_staking_apr"] for r in rows}
    assert math.isclose(got["VALAA"], 0.9855) and math.isclose(got["Other"], 0.657)


def test_apr_pivot(mart):
    pivot = reports.apr_pivot(mart).collect()
    assert len(pivot) == 6
    by = {r["validator"]: (r["100"], r["101"]) for r in pivot}
    assert math.isclose(by["VALAA1"][0], 0.73) and by["VALAA1"][1] is None
    assert math.isclose(by["VALAA2"][1], 0.365)
    assert sum(1 for v in by.values() if v == (None, None)) == 4


def test_ranking_ties_and_remainder(spark):
    m = mart_df(spark, ranking_rows())
    expected = [f"V{i:02d}" for i in range(1, 11)]
    assert [r["validator"] for r in reports.top_commission(m).orderBy("position").collect()] == expected
    assert [r["validator"] for r in reports.bottom_commission(m).orderBy("position").collect()] == expected
    top = reports.top_rewards_with_other(m).collect()
    assert [r["validator"] for r in top if r["validator"]] == [f"V{i:02d}" for i in range(12, 2, -1)]
    assert [r["total_rewards"] for r in top if r["label"] == "Other"] == [3.0]


def test_empty_and_nan_inputs(spark):
    empty = mart_df(spark, [])
    rows = reports.top_rewards_with_other(empty).collect()
    assert [(r["label"], r["total_rewards"]) for r in rows] == [("Other", 0.0)]
    # A made-up row whose reward and commission are NaN changes nothing.
    nan_row = dict(ranking_rows()[0], validator="V13", validator_staking_rewards=float("nan"),
                   validator_commission=float("nan"))
    m = mart_df(spark, ranking_rows() + [nan_row])
    assert "V13" not in [r["validator"] for r in reports.top_commission(m).collect()]
    assert "V13" not in [r["validator"] for r in reports.bottom_commission(m).collect()]
    assert "V13" not in [r["validator"] for r in reports.top_rewards_with_other(m).collect()]


def test_pivot_takes_the_latest_row_of_an_era(spark):
    first = ranking_rows()[0]
    second = dict(first, ts=first["ts"] + dt.timedelta(hours=6), validator_staking_apr=0.75)
    cells = {r["validator"]: r["500"] for r in reports.apr_pivot(mart_df(spark, ranking_rows() + [second])).collect()}
    assert len(cells) == 12 and cells["V01"] == 0.75 and cells["V02"] == 0.02
    with pytest.raises(Exception, match="repeated validator and time"):
        reports.apr_pivot(mart_df(spark, ranking_rows() + [first])).collect()


def test_top_k_plans_are_distributed(spark):
    m = mart_df(spark, ranking_rows())
    plan = reports.top_commission(m)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
