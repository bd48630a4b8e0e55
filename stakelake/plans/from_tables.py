"""Entry points over a folder of tables (`<tables_dir>/<name>.parquet`).

Each function takes (spark, tables_dir) and returns a DataFrame: it opens the
snapshot exports it needs, runs the operators, and, for jobs whose purpose is
to write (lake loads, merges, stored marts, streams), writes under a new
folder in the cluster's shared checkpoint folder and returns what was
written, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.functions.time import utc_date
from stakelake.operators import advice, approx, distribution, history, lookalikes, payouts, pools, reports, shifts
from stakelake.operators.exposure import exposure_backer_stakes as _exposure
from stakelake.operators.ingest import add_row_hash, row_keys as _row_keys, window_fingerprint as _fingerprint
from stakelake.operators.nominations import (
    co_nominated_pairs as _pairs,
    distinct_backers_per_validator as _backers,
    nomination_edges as _edges,
    nominator_target_churn as _churn,
    nominator_target_counts as _target_counts,
    orphan_nomination_targets as _orphans,
    unnominated_validators as _unnominated,
    validator_nominations as _nominations,
)
from stakelake.operators.quality import snapshot_quality_report as _quality
from stakelake.operators.records import (
    dedupe_raw_records as _dedupe,
    quarantine_invalid_records as _quarantine,
)
from stakelake.operators.validators import (
    active_staker_rows,
    build_mart,
    era_reward_summary as _era_rewards,
    staker_rows,
    validator_era_metrics as _metrics,
    validator_metrics_normalized as _normalized,
)
from stakelake.plans.ingest import first_load, incremental_ingest, source_window
from stakelake.plans.mart import publish_mart_versions as _publish_versions, refresh_mart_months, store_mart
from stakelake.plans.replay import replay_load_requests as _replay, replay_with_recovery
from stakelake.runtime import fresh_dir
from stakelake.schema import RAW_COLUMNS
from stakelake.sources.extract import extract_date_window as _extract
from stakelake.sources.lake import (
    lake_has_data,
    lake_scan,
    lake_scan_window as _scan_window,
)
from stakelake.sources.tables import read_stakings, read_table
from stakelake.sources.versions import materialize_table


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_stakings(spark, tables_dir, "stakings_raw")


def _probe_window(raw: DataFrame) -> tuple[dt.date, dt.date]:
    """From the UTC date of the earliest event plus 3 days to that date plus 9 days."""
    first = raw.select(F.min(utc_date("ts")).alias("d")).first()["d"]
    return first + dt.timedelta(days=3), first + dt.timedelta(days=9)


# Snapshot model -------------------------------------------------------------

def nomination_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nominator-to-validator edges from every distinct nominator row's target list."""
    return _edges(_raw(spark, tables_dir))


def validator_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validator and snapshot: the sorted nominator list and the number of nominations."""
    return _nominations(_edges(_raw(spark, tables_dir)))


def era_reward_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: total and mean validator reward and the active validator count."""
    return _era_rewards(staker_rows(_raw(spark, tables_dir)))


def validator_era_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per validator snapshot row: activity, stake measures, gross and after-commission yield."""
    return _metrics(staker_rows(_raw(spark, tables_dir)))


def validator_metrics_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validator metrics plus the era's mean reward and the yield at that mean."""
    return _normalized(staker_rows(_raw(spark, tables_dir)))


def build_validator_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart from the current export and store it, fully replacing the table."""
    return store_mart(spark, _raw(spark, tables_dir), fresh_dir(spark, "mart"))


def mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart over the current export as a lazy plan (not stored)."""
    return build_mart(_raw(spark, tables_dir))


def _counted_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart without nominator lists, for outputs that show only counts or metrics."""
    return build_mart(_raw(spark, tables_dir), nominator_lists=False)


# Lake ingest ----------------------------------------------------------------

def load_stakings_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the current export into a new month-partitioned lake; return the lake."""
    lake = fresh_dir(spark, "lake")
    first_load(spark, _raw(spark, tables_dir), lake)
    return lake_scan(spark, lake)


def _loaded_lake(spark: SparkSession, tables_dir: str) -> str:
    lake = fresh_dir(spark, "lake")
    first_load(spark, _raw(spark, tables_dir), lake)
    return lake


def merge_revisions_into_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the current export, then merge the later re-extract over its date window; return the lake."""
    lake = _loaded_lake(spark, tables_dir)
    delta = read_stakings(spark, tables_dir, "stakings_delta")
    window = source_window(delta)
    if window is not None:
        incremental_ingest(spark, delta, lake, window[0], window[1], force=True)
    return lake_scan(spark, lake)


def needs_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the re-extract's fingerprint with the freshly loaded lake's for the same dates."""
    from stakelake.operators.ingest import needs_refresh as _needs_refresh

    lake = _loaded_lake(spark, tables_dir)
    delta = read_stakings(spark, tables_dir, "stakings_delta")
    window = source_window(delta)
    # Without rows there are no dates to compare: both fingerprints are empty.
    incoming = (_extract(delta, *window) if window else delta).select(*RAW_COLUMNS).distinct()
    existing = _scan_window(spark, lake, *window) if window and lake_has_data(spark, lake) else None
    return _needs_refresh(incoming, existing)


def _replayed_lake(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    lake = fresh_dir(spark, "lake")
    results = _replay(
        spark,
        read_table(spark, tables_dir, "load_requests"),
        lambda name: read_stakings(spark, tables_dir, name),
        lake,
    )
    return lake, results


def replay_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every scheduled load request in order against a new lake; one outcome row per request."""
    return _replayed_lake(spark, tables_dir)[1]


def recover_failed_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill in history request by request, setting aside rows that collide; one row per attempt."""
    work = fresh_dir(spark, "backfill")
    return replay_with_recovery(
        spark,
        read_table(spark, tables_dir, "backfill_requests"),
        lambda name: read_stakings(spark, tables_dir, name),
        f"{work}/lake",
        f"{work}/quarantine",
    )


def publish_mart_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every load request and publish the mart after each that changed the lake; one row per version."""
    work = fresh_dir(spark, "versions")
    return _publish_versions(
        spark,
        read_table(spark, tables_dir, "load_requests"),
        lambda name: read_stakings(spark, tables_dir, name),
        f"{work}/lake",
        f"{work}/mart",
    )


def build_mart_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the load requests, then build and store the mart from the resulting lake."""
    lake, _ = _replayed_lake(spark, tables_dir)
    return store_mart(spark, lake_scan(spark, lake), fresh_dir(spark, "mart"), copies=False)


def incremental_mart_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a mart, merge the re-extract, and rebuild only the merged months of the stored mart."""
    lake = _loaded_lake(spark, tables_dir)
    target = fresh_dir(spark, "mart")
    mart = store_mart(spark, lake_scan(spark, lake), target, copies=False)
    delta = read_stakings(spark, tables_dir, "stakings_delta")
    window = source_window(delta)
    if window is None:
        return mart
    res = incremental_ingest(spark, delta, lake, *window, force=True)
    return refresh_mart_months(spark, lake, target, res.months)


def extract_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows dated 3 to 9 days after the first event date (a sample ingest window)."""
    raw = _raw(spark, tables_dir)
    start, end = _probe_window(raw)
    return _extract(raw, start, end)


def window_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change probe of that sample window: latest and earliest event time and row count."""
    raw = _raw(spark, tables_dir)
    start, end = _probe_window(raw)
    return _fingerprint(_extract(raw.select("ts"), start, end))


def lake_scan_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export into a new lake and read back the sample window's rows."""
    raw = _raw(spark, tables_dir)
    lake = _loaded_lake(spark, tables_dir)
    start, end = _probe_window(raw)
    return _scan_window(spark, lake, start, end)


def row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar columns and row key of every source row, repeats kept."""
    return _row_keys(_raw(spark, tables_dir))


def unified_stake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older narrow export and the current export as one distinct table."""
    legacy = read_stakings(spark, tables_dir, "stakings_legacy")
    return legacy.unionByName(_raw(spark, tables_dir)).distinct()


def dedupe_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source rows with the number of copies of each."""
    return _dedupe(_raw(spark, tables_dir))


def quarantine_invalid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write quarantined rows to their own table, load the rest into a new lake; return the quarantine."""
    raw = _raw(spark, tables_dir)
    bad = _quarantine(raw)
    work = fresh_dir(spark, "quarantine")
    stored = materialize_table(spark, bad, f"{work}/quarantine")
    # All rows with the key of a quarantined row are in the quarantine too, so
    # the other keys are exactly those of the loadable rows.
    bad_keys = add_row_hash(spark.read.parquet(stored)).select("unique_hash").distinct()
    kept = add_row_hash(raw).join(bad_keys, "unique_hash", "left_anti").select(*RAW_COLUMNS)
    first_load(spark, kept, f"{work}/lake")
    return spark.read.parquet(stored)


# Dashboards over the mart -----------------------------------------------------

def mart_date_bounds(spark, tables_dir):
    """Earliest and latest date of the mart."""
    return reports.date_bounds(_counted_mart(spark, tables_dir))


def mart_date_range(spark, tables_dir):
    """Mart rows of the last seven days present."""
    return reports.last_days(mart(spark, tables_dir), 7)


def avg_stake_snapshot(spark, tables_dir):
    """Average validator stake per era on the mart's last day."""
    m = _counted_mart(spark, tables_dir)
    return reports.avg_stake_snapshot(m, m.select(F.max("date")).scalar())


def avg_stake_trend(spark, tables_dir):
    """Average validator stake per era and date over all dates."""
    return reports.avg_stake_trend(_counted_mart(spark, tables_dir))


def active_inactive_by_date(spark, tables_dir):
    """Per date: active and other mart rows."""
    return reports.active_inactive_by_date(_counted_mart(spark, tables_dir))


def rewards_by_validator(spark, tables_dir):
    """Total reward per validator over all dates."""
    return reports.rewards_by_validator(_counted_mart(spark, tables_dir))


def apr_pivot(spark, tables_dir):
    """Yield matrix: validators by eras, each validator's latest row of an era."""
    return reports.apr_pivot(_counted_mart(spark, tables_dir))


def top_commission(spark, tables_dir):
    """The ten mart rows with the highest commission."""
    return reports.top_commission(_counted_mart(spark, tables_dir), 10)


def bottom_commission(spark, tables_dir):
    """The ten mart rows with the lowest commission."""
    return reports.bottom_commission(_counted_mart(spark, tables_dir), 10)


def top_rewards_with_other(spark, tables_dir):
    """The ten validators with the largest total reward, plus an Other row."""
    return reports.top_rewards_with_other(_counted_mart(spark, tables_dir), 10)


def reward_share_pct(spark, tables_dir):
    """Those ten validators' and Other's percentage of all rewards."""
    return reports.reward_share_pct(_counted_mart(spark, tables_dir), 10)


def top_normalized_apr_with_other(spark, tables_dir):
    """The ten mart rows with the highest normalized yield, plus an Other row."""
    return reports.top_normalized_apr_with_other(_counted_mart(spark, tables_dir), 10)


def nominators_vs_stake(spark, tables_dir):
    """One (nominations, stake) point per mart row."""
    return reports.nominators_vs_stake(_counted_mart(spark, tables_dir))


def commission_rows(spark, tables_dir):
    """Mart rows with both a validator and a commission."""
    return reports.commission_rows(mart(spark, tables_dir))


# Histories and network statistics -------------------------------------------

def _metrics_of(spark, tables_dir):
    return _metrics(staker_rows(_raw(spark, tables_dir)))


def _active_of(spark, tables_dir):
    return active_staker_rows(_raw(spark, tables_dir))


def validator_stake_changes(spark, tables_dir):
    """Change in each validator's stake since its previous snapshot."""
    return history.validator_stake_changes(_metrics_of(spark, tables_dir))


def commission_change_events(spark, tables_dir):
    """Snapshots at which a validator's commission differs from the previous one."""
    return history.commission_change_events(_metrics_of(spark, tables_dir))


def commission_periods(spark, tables_dir):
    """Stretches of unchanged commission per validator."""
    return history.commission_periods(_metrics_of(spark, tables_dir))


def validator_active_streaks(spark, tables_dir):
    """Longest run of consecutive active eras per validator."""
    return history.validator_active_streaks(_active_of(spark, tables_dir))


def rolling_effective_apr(spark, tables_dir):
    """Trailing seven-era mean of each validator's after-commission yield."""
    return history.rolling_effective_apr(_metrics_of(spark, tables_dir))


def validator_lifetime_summary(spark, tables_dir):
    """Per validator over all snapshots: span, activity, rewards, yield, commission range."""
    return history.validator_lifetime_summary(_metrics_of(spark, tables_dir))


def daily_staking_totals(spark, tables_dir):
    """Per calendar day: eras, snapshots, active rows, stake and rewards."""
    return history.daily_staking_totals(_active_of(spark, tables_dir))


def active_set_changes(spark, tables_dir):
    """Per era: active set size and validators entering and leaving it."""
    return history.active_set_changes(_active_of(spark, tables_dir))


def stake_rank_per_snapshot(spark, tables_dir):
    """Each active validator's stake rank within its snapshot."""
    return distribution.stake_rank_per_snapshot(_active_of(spark, tables_dir))


def nakamoto_coefficient(spark, tables_dir):
    """Per snapshot: fewest validators holding more than a third of the stake."""
    return distribution.nakamoto_coefficient(_active_of(spark, tables_dir))


def stake_gini_by_snapshot(spark, tables_dir):
    """Per snapshot: Gini coefficient of active stake."""
    return distribution.stake_gini_by_snapshot(_active_of(spark, tables_dir))


def network_yield_by_snapshot(spark, tables_dir):
    """Per snapshot: simple and stake-weighted mean gross yield."""
    return distribution.network_yield_by_snapshot(_metrics_of(spark, tables_dir))


def yield_by_commission(spark, tables_dir):
    """Mean gross and after-commission yield per commission level."""
    return distribution.yield_by_commission(_metrics_of(spark, tables_dir))


def reward_rate_by_snapshot(spark, tables_dir):
    """Per snapshot: reward per era point and its per-validator range."""
    return distribution.reward_rate_by_snapshot(_active_of(spark, tables_dir))


def yield_outliers(spark, tables_dir):
    """Validator snapshots whose yield is more than three MADs from the snapshot median."""
    return distribution.yield_outliers(_metrics_of(spark, tables_dir))


def top_validators_by_recent_yield(spark, tables_dir):
    """The ten best validators by mean after-commission yield over the last seven eras."""
    return history.top_by_recent_yield(_metrics_of(spark, tables_dir))


# Nomination graph -----------------------------------------------------------

def orphan_nomination_targets(spark, tables_dir):
    """Nominations naming accounts without a validator row in that snapshot."""
    raw = _raw(spark, tables_dir)
    return _orphans(raw, _edges(raw))


def unnominated_validators(spark, tables_dir):
    """Validator rows no nomination reaches (absent from the mart)."""
    raw = _raw(spark, tables_dir)
    return _unnominated(raw, _edges(raw))


def nominator_target_counts(spark, tables_dir):
    """Per snapshot: how many nominators name how many validators."""
    return _target_counts(_raw(spark, tables_dir))


def nominator_target_churn(spark, tables_dir):
    """Validators each nominator added, dropped and kept between its snapshots."""
    return _churn(_raw(spark, tables_dir))


def co_nominated_pairs(spark, tables_dir):
    """The hundred validator pairs most often named together."""
    return _pairs(_raw(spark, tables_dir), 100)


def distinct_backers_per_validator(spark, tables_dir):
    """Per validator: distinct nominators, nominations and snapshots over the period."""
    return _backers(_edges(_raw(spark, tables_dir)))


def nominator_yield_estimate(spark, tables_dir):
    """Per nomination list: mean after-commission yield of the validators it names."""
    from stakelake.operators.nominations import nominator_yield_estimate as _yield_estimate

    raw = _raw(spark, tables_dir)
    return _yield_estimate(_edges(raw), _metrics(staker_rows(raw)))


def exposure_backer_stakes(spark, tables_dir):
    """One row per backer and stake of each validator's exposure record."""
    return _exposure(_raw(spark, tables_dir))


def snapshot_quality_report(spark, tables_dir):
    """Per snapshot: row counts by kind, repeats, inactive and unpaid validators, empty lists."""
    return _quality(_raw(spark, tables_dir))


def pool_membership_by_snapshot(spark, tables_dir):
    """Per pool and snapshot: members and bonded and unbonding balances."""
    return pools.pool_membership_by_snapshot(pools.pool_member_rows(_raw(spark, tables_dir)))


def pool_member_flows(spark, tables_dir):
    """Members joining and leaving each pool between its snapshots."""
    return pools.pool_member_flows(pools.pool_member_rows(_raw(spark, tables_dir)))


# Approximate aggregates -----------------------------------------------------

def approx_distinct_backers(spark, tables_dir):
    """Sketch estimate of each validator's distinct nominators."""
    return approx.approx_distinct_backers(_edges(_raw(spark, tables_dir)))


def approx_stake_quantiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile stake per snapshot."""
    return approx.approx_stake_quantiles(_active_of(spark, tables_dir))


def approx_top_targets(spark, tables_dir):
    """The twenty most-nominated validators with their nomination counts."""
    return approx.approx_top_targets(_edges(_raw(spark, tables_dir)), 20)


# Streams --------------------------------------------------------------------

def _run_stream(spark, tables_dir, start_fn, name):
    from stakelake.runtime import fresh_dir as _fresh

    work = _fresh(spark, name)
    query = start_fn(spark, f"{tables_dir.rstrip('/')}/stakings_raw.parquet", work, f"{work}/_checkpoint")
    query.awaitTermination()
    return work


def stream_stakings_to_lake(spark, tables_dir):
    """Stream the export into a new lake exactly once per row; return the lake."""
    from stakelake.streaming import stream_stakings_to_lake as start

    work = _run_stream(
        spark, tables_dir, lambda s, src, w, ck: start(s, src, f"{w}/lake", ck), "stream-lake"
    )
    return lake_scan(spark, f"{work}/lake")


def stream_era_rewards(spark, tables_dir):
    """Stream the export and keep the per-snapshot reward summary current."""
    from stakelake.streaming import stream_era_rewards as start
    from stakelake.streaming.jobs import read_era_rewards

    return read_era_rewards(spark, _run_stream(spark, tables_dir, start, "stream-era-rewards"))


def stream_nomination_edges(spark, tables_dir):
    """Stream the export and append nomination edges as rows arrive."""
    from stakelake.streaming import stream_nomination_edges as start
    from stakelake.streaming.jobs import read_edges

    return read_edges(spark, _run_stream(spark, tables_dir, start, "stream-edges"))


def stream_validator_nominations(spark, tables_dir):
    """Stream the export and keep per-snapshot nomination counts current."""
    from stakelake.streaming import stream_validator_nominations as start
    from stakelake.streaming.jobs import read_nomination_counts

    return read_nomination_counts(spark, _run_stream(spark, tables_dir, start, "stream-nominations"))


def stream_silent_validator_alerts(spark, tables_dir):
    """Stream the export and alert when validators drop out of the active set; return the silences."""
    from stakelake.streaming import stream_silent_validator_alerts as start
    from stakelake.streaming.jobs import read_silences

    return read_silences(spark, _run_stream(spark, tables_dir, start, "stream-silences"))


# Graph, forecast, clusters and dashboards -------------------------------------

def nomination_components(spark, tables_dir):
    """Connected groups of nominators and validators per snapshot."""
    from stakelake.operators.graph import nomination_components as _components
    from stakelake.runtime import shared_root

    shared_root(spark)
    return _components(_edges(_raw(spark, tables_dir)))


def next_era_apr_forecast(spark, tables_dir):
    """Backtested forecasts of the last five eras and the next era's after-commission yield."""
    from stakelake.operators.forecast import next_era_apr_forecast as _forecast

    return _forecast(_metrics_of(spark, tables_dir))


def validator_behaviour_clusters(spark, tables_dir):
    """Behaviour clusters of validators by commission, stake, activity and yield."""
    from stakelake.operators.clusters import validator_behaviour_clusters as _clusters

    return _clusters(_metrics_of(spark, tables_dir))


def _mart_dates(m):
    bounds = reports.date_bounds(m).first()
    return bounds["min_date"], bounds["max_date"]


def refresh_leaderboard(spark, tables_dir):
    """Leaderboard outputs over every date the mart holds, written as tables."""
    from stakelake.plans.dashboards import refresh_leaderboard as _refresh

    return _refresh(spark, mart(spark, tables_dir), None, None, fresh_dir(spark, "leaderboard"))


def refresh_validator_status(spark, tables_dir):
    """Validator status outputs: bounds, the last day's average stake, the full-range trend."""
    from stakelake.plans.dashboards import refresh_validator_status as _refresh

    m = mart(spark, tables_dir)
    first, last = _mart_dates(m)
    return _refresh(spark, m, last, first, last, fresh_dir(spark, "validator-status"))


# Payouts and advice for nominators ------------------------------------------

def validator_payout_delay(spark, tables_dir):
    """Per validator: snapshots without a reward and how many eras later the re-extract shows them paid."""
    return payouts.validator_payout_delay(
        _raw(spark, tables_dir), read_stakings(spark, tables_dir, "stakings_delta")
    )


def nominator_payout_statement(spark, tables_dir):
    """Monthly statement per backer over the lake with late payments merged in."""
    return payouts.nominator_payouts(merge_revisions_into_lake(spark, tables_dir))


def commission_raised_after_nomination(spark, tables_dir):
    """Nominations whose validator has raised its commission since."""
    raw = _raw(spark, tables_dir)
    columns = ["storage", "address_ss58", "era", "ts", "validator_commission"]
    both = raw.select(*columns).unionByName(read_stakings(spark, tables_dir, "stakings_legacy").select(*columns))
    return advice.commission_raised_after_nomination(_edges(raw, keep=["submitted_in"]), both)


def backtest_top_yield_picks(spark, tables_dir):
    """Era by era: next-era yield of the ten validators with the best recent yield, against all."""
    return advice.backtest_top_yield_picks(_metrics_of(spark, tables_dir))


def commission_above_declared(spark, tables_dir):
    """Per payout: the commission taken against the one last declared, over the lake with late payments."""
    return payouts.commission_above_declared(merge_revisions_into_lake(spark, tables_dir))


def nominator_idle_eras(spark, tables_dir):
    """Per nominator: eras in which its stake earned nothing, over the lake with late rows merged in."""
    return payouts.nominator_idle_eras(merge_revisions_into_lake(spark, tables_dir))


def validator_nomination_rank(spark, tables_dir):
    """Validators by their standing in each snapshot's nomination graph."""
    from stakelake.operators.graph import validator_nomination_rank as _rank

    return _rank(_edges(_raw(spark, tables_dir)))


def validator_yield_shifts(spark, tables_dir):
    """Lasting shifts in the yield that validators leave their backers, over old and current exports."""
    return shifts.validator_yield_shifts(_metrics(staker_rows(unified_stake_rows(spark, tables_dir))))


def nominator_lookalikes(spark, tables_dir):
    """Nominators whose current target lists are equal or nearly equal."""
    return lookalikes.nominator_lookalikes(_raw(spark, tables_dir))


def validator_groups_named_together(spark, tables_dir):
    """The largest groups of validators that one in a hundred choices name together."""
    return lookalikes.validator_groups_named_together(_raw(spark, tables_dir))


# Consistency across record kinds ----------------------------------------------

def total_stake_reconciliation(spark, tables_dir):
    """Per snapshot: network total stake against the exported active stake."""
    from stakelake.operators.coverage import total_stake_reconciliation as _reconcile

    return _reconcile(_raw(spark, tables_dir))


def exposure_vs_nominations(spark, tables_dir):
    """Per validator snapshot: exposure backers and how many of them nominated it."""
    from stakelake.operators.coverage import exposure_vs_nominations as _compare

    raw = _raw(spark, tables_dir)
    return _compare(raw, _edges(raw))


def pool_commission_history(spark, tables_dir):
    """Stretches of unchanged commission per nomination pool."""
    from stakelake.operators.coverage import pool_commission_history as _history

    return _history(_raw(spark, tables_dir))


def revision_audit(spark, tables_dir):
    """What the later re-extract changes in the current export, column by column, per row key."""
    from stakelake.operators.ingest import keyed_lake_rows, revision_audit as _audit

    # Both sides come out of their key grouping partitioned by unique_hash, so
    # the audit join needs no further shuffle.
    return _audit(
        keyed_lake_rows(read_stakings(spark, tables_dir, "stakings_delta")),
        keyed_lake_rows(_raw(spark, tables_dir)),
    )
