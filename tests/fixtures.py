"""Small hand-built snapshot tables (made up for the tests) with their expected results."""

from __future__ import annotations

import datetime as dt

from stakelake.schema import RAW_COLUMNS, RAW_SCHEMA

UTC = dt.timezone.utc
TS100 = dt.datetime(2024, 3, 31, 15, 0, 0, tzinfo=UTC)
TS101 = dt.datetime(2024, 4, 1, 15, 0, 0, tzinfo=UTC)


def raw_df(spark, rows: list[dict]):
    """A source-layout DataFrame; columns not given are NULL."""
    return spark.createDataFrame(
        [tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA
    )


def staker(era, ts, address, total, commission, rewards, **extra):
    row = dict(
        address_ss58=address, address_pubkey=f"0x{address}", section="staking",
        storage="ErasStakers", block_number=era, block_hash=f"0xb{era}", ts=ts, era=era,
        validator_total=total, validator_commission=commission,
        validator_staking_rewards=rewards,
    )
    row.update(extra)
    return row


def nominator(era, ts, address, pv):
    return dict(
        address_ss58=address, address_pubkey=f"0x{address}", section="staking",
        storage="Nominators", block_number=era, block_hash=f"0xb{era}", ts=ts, era=era, pv=pv,
    )


def two_eras_rows() -> list[dict]:
    """Two eras exercising inactive, unpaid, zero-stake and unnominated validators and odd lists."""
    rows = [
        staker(100, TS100, "VALAA1", 1000.0, 0.1, 2.0),
        staker(100, TS100, "VALAA2", 2000.0, 0.0, 8.0),
        staker(100, TS100, "VALCC3", 500.0, 1.0, None),
        staker(100, TS100, "VALDD4", None, 0.05, 9.0),
        staker(100, TS100, "VALEE5", 4000.0, 0.2, 2.0),
        staker(101, TS101, "VALAA1", 0.0, 0.1, 1.0),
        staker(101, TS101, "VALAA2", 5000.0, 0.5, 5.0),
        nominator(100, TS100, "N1", '{"targets":["VALAA1","VALAA2"]}'),
        nominator(100, TS100, "N2", '{"targets":["VALAA1","VALAA1","VALCC3"]}'),
        nominator(100, TS100, "N3", '{"targets":[]}'),
        nominator(100, TS100, "N4", '{"targets":["VALDD4",null,"VALEE5"]}'),
        nominator(100, TS100, "N5", '{"targets":[null,"VALZZ9"]}'),
        nominator(100, TS100, "N6", None),
        nominator(101, TS101, "N1", '{"targets":["VALAA1","\\"VALAA2\\""]}'),
        nominator(101, TS101, "N2", "{}"),
    ]
    # An exact repeat of a source row must count once.
    rows.append(dict(rows[0]))
    rows.append(dict(rows[8]))
    return rows


# era, validator, active, apr, effective, normalized, nominatorcnt, nominators
EXPECTED_MART = [
    (100, None, None, None, None, None, 3, "N3,N5,N6"),
    (100, "VALAA1", True, 0.73, 0.657, 0.9855, 3, "N1,N2,N2"),
    (100, "VALAA2", True, 1.46, 1.46, 0.5475, 1, "N1"),
    (100, "VALCC3", True, None, None, None, 1, "N2"),
    (100, "VALDD4", False, None, None, None, 1, "N4"),
    (100, "VALZZ9", None, None, None, None, 1, "N5"),
    (101, None, None, None, None, None, 1, "N2"),
    (101, "VALAA1", True, None, None, None, 1, "N1"),
    (101, "VALAA2", True, 0.365, 0.1825, 0.1095, 1, "N1"),
]


def mart_df(spark, rows: list[dict]):
    """A mart-layout DataFrame; columns not given are NULL."""
    from pyspark.sql import types as T

    from stakelake.schema import MART_COLUMNS

    types = {
        "validator": T.StringType(), "era": T.LongType(), "ts": T.TimestampType(),
        "date": T.DateType(), "validator_is_active": T.BooleanType(),
        "validator_reward_points": T.LongType(), "nominatorcnt": T.LongType(),
        "nominators": T.StringType(),
    }
    schema = T.StructType(
        [T.StructField(c, types.get(c, T.DoubleType()), True) for c in MART_COLUMNS]
    )
    return spark.createDataFrame([tuple(r.get(c) for c in MART_COLUMNS) for r in rows], schema)


def ranking_rows() -> list[dict]:
    """One era, validators V01..V12: validator i has reward i and commission 0.5."""
    return [
        dict(validator=f"V{i:02d}", era=500, ts=TS100, date=TS100.date(), validator_is_active=True,
             validator_total=100.0 * i, validator_commission=0.5, validator_staking_rewards=float(i),
             validator_staking_apr=0.01 * i, validator_normalized_staking_apr=0.1 * i,
             nominatorcnt=1, nominators="N")
        for i in range(1, 13)
    ]
