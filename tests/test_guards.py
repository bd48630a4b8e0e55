"""Jobs that must fail on ambiguous or malformed rows, and long chains in the nomination graph."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stakelake.functions import targets_array, valid_json, with_checked_json
from stakelake.operators.graph import connected_components, nomination_components
from stakelake.operators.history import commission_change_events, commission_periods, validator_stake_changes
from stakelake.plans.ingest import first_load
from tests.fixtures import raw_df, two_eras_rows

T0 = dt.datetime(2024, 5, 1)
DAY = dt.timedelta(days=1)


def metrics(spark, rows):
    return spark.createDataFrame(
        rows, "validator string, era long, ts timestamp, validator_total double, validator_commission double"
    )


@pytest.mark.parametrize("job", [validator_stake_changes, commission_change_events, commission_periods])
def test_two_rows_with_one_ts_fail_the_history(spark, job):
    good = [("a", 1, T0, 5.0, 0.1), ("a", 2, T0 + DAY, 7.0, 0.2), ("b", 1, T0, 1.0, 0.1)]
    assert job(metrics(spark, good)).collect()
    with pytest.raises(PySparkException, match="two rows with one ts for a"):
        job(metrics(spark, [*good, ("a", 3, T0 + DAY, 7.0, 0.2)])).collect()


def test_history_by_hand(spark):
    rows = [("a", 1, T0, 5.0, 0.1), ("a", 2, T0 + DAY, 7.0, 0.1), ("a", 3, T0 + 2 * DAY, None, 0.3)]
    changes = validator_stake_changes(metrics(spark, rows)).orderBy("ts").collect()
    assert [(r.prev_total, r.stake_change) for r in changes] == [(None, None), (5.0, 2.0), (7.0, None)]
    assert [tuple(r)[1:] for r in commission_change_events(metrics(spark, rows)).collect()] == [
        (3, T0 + 2 * DAY, 0.1, 0.3)
    ]
    periods = commission_periods(metrics(spark, rows)).orderBy("from_ts").collect()
    assert [(r.validator_commission, r.from_era, r.to_era, r.row_cnt) for r in periods] == [(0.1, 1, 2, 2), (0.3, 3, 3, 1)]


@pytest.mark.parametrize(
    "text, valid",
    [
        ('{"targets":["a"]}', True), ('{"targets":["a"]} junk', False), ('{"x":1,"x":2}', True), ("1,2", False),
        ("", False), ("null", True), (" [1] ", True), ("{'a':1}", False), ('1}, "w":{"a":2', False), (None, None),
    ],
)
def test_valid_json(spark, text, valid):
    df = spark.createDataFrame([(text,)], "pv string")
    assert df.select(valid_json(df)).first()[0] == valid
    if valid is False:
        with pytest.raises(PySparkException, match="malformed JSON"):
            with_checked_json(df).select(targets_array()).collect()


def test_target_values_keep_their_own_text(spark):
    text = '{"targets":["a", {"b":1,"a":[1, 2]}, 3, null], "x":1, "x":2}'
    df = with_checked_json(spark.createDataFrame([(text,)], "pv string"))
    assert df.select(targets_array()).first()[0] == ["a", '{"b":1,"a":[1,2]}', "3", None]


def test_a_long_chain_is_one_component(spark):
    n = 400
    chain = spark.range(n - 1).select(F.lit(1).alias("g"), (F.col("id") * 7919 % n).alias("a"), ((F.col("id") + 1) * 7919 % n).alias("b"))
    other = spark.createDataFrame([(2, 5, 6), (2, 9, 9), (2, None, 4)], "g int, a long, b long")
    found = connected_components(chain.unionByName(other), ["g"])
    assert {(r.g, r.component): r.n for r in found.groupBy("g", "component").agg(F.count("*").alias("n")).collect()} == {
        (1, 0): n, (2, 5): 2,
    }


def test_nominators_without_targets_are_components_of_their_own(spark):
    edges = spark.createDataFrame(
        [("n1", 1, T0, "v1"), ("n2", 1, T0, "v1"), ("n3", 1, T0, None), ("n1", 2, T0 + DAY, "v2")],
        "nominator string, era long, ts timestamp, target string",
    )
    assert {(r.node, r.era, r.component, r.component_size) for r in nomination_components(edges).collect()} == {
        ("n1", 1, "n1", 3), ("n2", 1, "n1", 3), ("v1", 1, "n1", 3), ("n3", 1, "n3", 1), ("n1", 2, "n1", 2), ("v2", 2, "n1", 2),
    }


def test_shared_targets_are_connected_once(spark, monkeypatch):
    from stakelake.operators import graph

    handed = []
    monkeypatch.setattr(graph, "connected_components", lambda links, keys: handed.append(links.count()) or connected_components(links, keys))
    edges = spark.createDataFrame(
        [(f"n{k}", 1, T0, f"v{i}") for k in range(30) for i in range(10)],
        "nominator string, era long, ts timestamp, target string",
    )
    found = nomination_components(edges).collect()
    assert {(r.component, r.component_size) for r in found} == {("n0", 40)} and len(found) == 40
    assert handed == [30 + 10]


def test_unchanged_window_is_skipped_without_reading_record_values(spark, scratch_dir):
    raw = raw_df(spark, two_eras_rows())
    loaded = first_load(spark, raw, f"{scratch_dir}/lake")
    unreadable = raw.withColumn("pv", F.raise_error(F.lit("pv was read")).cast("string"))
    again = first_load(spark, unreadable, f"{scratch_dir}/lake")
    assert (loaded.action, again.action) == ("loaded", "skipped") and again.lake_rows == loaded.lake_rows
