"""Physical plans: pushdown, pruning, broadcasts of bounded tables and no Python in hot paths."""

import pytest

from stakelake.operators.validators import build_mart, staker_rows, validator_metrics_normalized
from stakelake.sources.tables import read_stakings
from tests.conftest import data_root


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def raw(spark):
    return read_stakings(spark, f"{data_root()}/sf0.01")


def test_record_kind_filter_and_pruning_reach_the_scan(raw):
    text = plan_of(build_mart(raw))
    assert "EqualTo(storage,Nominators)" in text
    assert "EqualTo(storage,ErasStakers)" in text
    # The metrics side never reads the wide record values.
    assert "validator_total" in text


def test_era_average_is_broadcast(raw):
    text = plan_of(validator_metrics_normalized(staker_rows(raw)))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_mart_runs_without_python(raw):
    text = plan_of(build_mart(raw))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in text


def test_merge_joins_key_grouped_rows_without_reshuffling(spark):
    from stakelake.operators.ingest import keyed_lake_rows, upsert_coalesce

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = f"{data_root()}/sf0.001"
        incoming = keyed_lake_rows(read_stakings(spark, tables, "stakings_delta")).persist()
        old = keyed_lake_rows(read_stakings(spark, tables)).drop("key_variants")
        text = plan_of(upsert_coalesce(incoming, old))
        incoming.unpersist()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    join_side = text.split("SortMergeJoin", 1)[1]
    first_child = join_side.split("InMemoryTableScan", 1)[0]
    assert "Exchange" not in first_child


def test_exposures_meet_nominations_without_a_broadcast(spark):
    from stakelake.operators.coverage import exposure_vs_nominations
    from stakelake.operators.nominations import nomination_edges
    from tests.fixtures import TS100, nominator, raw_df, staker

    # Made-up exposures: a backer listed twice, one that named nobody, one without an account.
    others = '[{"who":"N1","value":5},{"who":"N1","value":7},{"who":"N2","value":1},{"value":2}]'
    rows = raw_df(spark, [
        staker(100, TS100, "V1", 1.0, 0.1, 1.0, pv='{"others":%s}' % others),
        staker(100, TS100, "V2", 1.0, 0.1, 1.0, pv='{"others":[{"who":"N1","value":3}]}'),
        nominator(100, TS100, "N1", '{"targets":["V1","V1","V3"]}'), nominator(100, TS100, "N2", None),
    ])
    compared = exposure_vs_nominations(rows, nomination_edges(rows))
    assert "BroadcastExchange" not in plan_of(compared)
    found = {r.validator: tuple(r)[3:] for r in compared.collect()}
    assert found == {"V1": (4, 2, 15, 12), "V2": (1, 0, 3, None)}


def test_first_load_and_quarantine_move_rows_once(spark):
    from stakelake.operators.ingest import keyed_lake_rows
    from stakelake.operators.records import quarantine_invalid_records
    from stakelake.sources.lake import in_time_order

    raw = read_stakings(spark, f"{data_root()}/sf0.001")
    dealt = keyed_lake_rows(raw, in_time_order=True)
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, keyed_lake_rows(raw).collect()))
    for rows in (in_time_order(dealt, dealt=True), quarantine_invalid_records(raw)):
        assert plan_of(rows).split("Initial Plan")[0].count("Exchange ") == 1


def test_nominator_lists_are_built_in_one_shuffle(spark):
    from stakelake.operators.nominations import validator_nominations

    edges = spark.createDataFrame([], "nominator string, era long, ts timestamp, target string")
    plan = validator_nominations(edges)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_month_scan_opens_only_that_month(spark, tmp_path):
    import datetime as dt

    from stakelake.plans.ingest import incremental_ingest
    from stakelake.sources.lake import lake_scan_months

    lake = str(tmp_path / "lake")
    raw = read_stakings(spark, f"{data_root()}/sf0.001")
    incremental_ingest(spark, raw, lake, dt.date(2020, 1, 1), dt.date(2030, 12, 31))
    months = sorted({(r["year"], r["month"]) for r in spark.read.parquet(lake).select("year", "month").distinct().collect()})
    assert len(months) >= 2
    y, m = months[0]
    files = lake_scan_months(spark, lake, [(y, m)]).inputFiles()
    assert files and all(f"/year={y}/month={m}/" in f for f in files)


def test_idle_eras_do_not_move_single_nominations(spark):
    from stakelake.operators.payouts import nominator_idle_eras
    from stakelake.schema import RAW_SCHEMA

    plan = plan_of(nominator_idle_eras(spark.createDataFrame([], RAW_SCHEMA)))
    assert not any("Exchange" in line and "nominator" in line and "target" in line for line in plan.splitlines())
    assert "keys=[nominator" in plan and "target#" not in plan.split("keys=[nominator", 1)[1].split("]", 1)[0]


def test_lake_rows_build_a_mart_without_a_search_for_copies(spark):
    from stakelake.schema import LAKE_SCHEMA

    shuffles = lambda **how: plan_of(build_mart(spark.createDataFrame([], LAKE_SCHEMA), **how)).count("Exchange hash")
    assert shuffles(copies=False) < shuffles()


def test_rows_with_a_key_of_their_own_stay_in_place(spark):
    from pyspark.sql import functions as F
    from stakelake.operators.ingest import keyed_lake_rows, keyed_rows_in_place, shared_keys
    from tests.fixtures import TS100, raw_df, staker

    # Made-up rows: one alone, one repeated, and two different ones with one key.
    alone, twice, other = (staker(100, TS100, v, 1.0, 0.1, 1.0) for v in ("V1", "V2", "V3"))
    rows = raw_df(spark, [alone, twice, twice, other, dict(other, storage="Validators")])
    shared = shared_keys(rows)
    assert shared.count() == 2
    in_place = keyed_rows_in_place(rows, shared)
    assert sorted(map(repr, in_place.collect())) == sorted(map(repr, keyed_lake_rows(rows).collect()))
    # Only the key hashes and the rows with a shared key are shuffled.
    grouped = keyed_rows_in_place(rows.withColumn("pv", F.lit("x")), shared.limit(0))
    assert [r.address_ss58 for r in grouped.where("key_variants = 1").collect()].count("V2") == 2


def test_an_ingest_measures_its_window_without_reading_the_rows_again(spark, scratch_dir, monkeypatch):
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F
    from stakelake.plans import ingest
    from tests.fixtures import TS100, TS101, raw_df, staker

    measured, profile, others = [], ingest._profile, ingest.rows_of_other_keys
    monkeypatch.setattr(ingest, "_profile", lambda *args: measured.append(profile(*args)) or measured[-1])
    unread = F.raise_error(F.lit("read")).cast("int")
    monkeypatch.setattr(ingest, "rows_of_other_keys", lambda *args: others(*args).withColumns({"month": unread, "key_variants": unread}))
    # Made-up rows: a repeated one, one without an account, and one of the next month.
    rows = [staker(100, TS100, v, 1.0, 0.1, 1.0) for v in ("V1", "V1", "V2")] + [staker(101, TS101, "V1", 1.0, 0.1, 1.0)]
    rows[2].update(address_ss58=None, address_pubkey=None)
    with pytest.raises(PySparkException, match="read"):  # only now, to be written
        ingest.first_load(spark, raw_df(spark, rows), f"{scratch_dir}/lake")
    (last, first, count), months, variants = measured[0]
    assert (last - first, count, variants) == (TS101 - TS100, 3, 1)
    assert months == {(2024, 3), (2024, 4)}


def test_an_ingest_keeps_only_grouped_rows_in_memory(spark, scratch_dir, monkeypatch):
    from stakelake.plans import ingest

    kept, publish = [], ingest._ingest

    def watched(session, incoming, *args):
        kept.append(incoming.storageLevel.useMemory)
        return publish(session, incoming, *args)

    monkeypatch.setattr(ingest, "_ingest", watched)
    raw = read_stakings(spark, f"{data_root()}/sf0.001")
    result = ingest.first_load(spark, raw.unionByName(raw.limit(5)), f"{scratch_dir}/lake")
    assert result.rows_written == raw.distinct().count()
    assert kept == [False]
