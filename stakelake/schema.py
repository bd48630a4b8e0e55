"""Column layouts of the snapshot source, the lake and the mart."""

from __future__ import annotations

from pyspark.sql import types as T

# Record kinds (the `storage` column) that the models read.
ERAS_STAKERS = "ErasStakers"
NOMINATORS = "Nominators"
POOL_MEMBERS = "PoolMembers"
VALIDATORS = "Validators"

# The snapshot export promises that rows equal on these columns are copies of
# one record, so they identify a source record.
RECORD_KEY = ("address_pubkey", "block_hash", "storage")

# Parts of the lake's row key, in hashing order.
ROW_KEY_PARTS = ("block_number", "block_hash", "ts", "address_pubkey")

RAW_FIELDS = [
    ("address_ss58", T.StringType()),
    ("address_pubkey", T.StringType()),
    ("section", T.StringType()),
    ("storage", T.StringType()),
    ("track", T.StringType()),
    ("block_number", T.LongType()),
    ("block_hash", T.StringType()),
    ("ts", T.TimestampType()),
    ("era", T.LongType()),
    ("submitted_in", T.LongType()),
    ("suppressed", T.BooleanType()),
    ("validator_total", T.DoubleType()),
    ("validator_own", T.DoubleType()),
    ("validator_commission", T.DoubleType()),
    ("validator_reward_shares", T.DoubleType()),
    ("validator_reward_points", T.LongType()),
    ("validator_staking_rewards", T.DoubleType()),
    ("total_staked", T.DoubleType()),
    ("total_reward_points", T.LongType()),
    ("total_staking_rewards", T.DoubleType()),
    ("nominationpools_id", T.LongType()),
    ("nominationpools_total", T.DoubleType()),
    ("nominationpools_member_cnt", T.LongType()),
    ("nominationpools_commission", T.DoubleType()),
    ("nominationpools_rewardpools", T.StringType()),
    ("member_bonded", T.DoubleType()),
    ("member_unbonded", T.DoubleType()),
    ("member_share", T.DoubleType()),
    ("targets", T.StringType()),
    ("pv", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]

DERIVED_FIELDS = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("date", T.DateType()),
    ("unique_hash", T.StringType()),
]


def raw_schema(ts_col: str = "ts") -> T.StructType:
    """The 30 source columns, for exports that name the event time `ts_col`."""
    return T.StructType([T.StructField(ts_col if n == "ts" else n, t, True) for n, t in RAW_FIELDS])


def lake_schema(ts_col: str = "ts") -> T.StructType:
    """The source columns and the derived ones of a lake whose event time is named `ts_col`."""
    return T.StructType(raw_schema(ts_col).fields + [T.StructField(n, t, True) for n, t in DERIVED_FIELDS])


RAW_SCHEMA = raw_schema()
LAKE_SCHEMA = lake_schema()
LAKE_COLUMNS = LAKE_SCHEMA.names
PARTITION_COLUMNS = ("year", "month")

# The six validator measures copied from ErasStakers rows into the mart.
MEASURES = [
    "validator_total",
    "validator_own",
    "validator_commission",
    "validator_reward_shares",
    "validator_reward_points",
    "validator_staking_rewards",
]

MART_COLUMNS = (
    ["validator", "era", "ts", "date", "validator_is_active"]
    + MEASURES
    + [
        "validator_staking_apr",
        "validator_effective_staking_apr",
        "validator_normalized_staking_apr",
        "nominatorcnt",
        "nominators",
    ]
)
