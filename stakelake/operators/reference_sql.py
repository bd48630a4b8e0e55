"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Each constant is a complete query over the tables registered as views under
their names (stakings_raw, stakings_delta, stakings_legacy). They restate the
definitions plainly (full-row DISTINCT, pairwise sums, self-joins) so that
tests can compare the Spark operators against an independent formulation.
Times are read in UTC.
"""

from __future__ import annotations

_DISTINCT_RAW = "raw AS (SELECT DISTINCT * FROM stakings_raw)"

_UTC_DATE = "CAST(timezone('UTC', {ts}) AS DATE)"

_EDGES = """
nom AS (SELECT * FROM raw WHERE storage = 'Nominators'),
parsed AS (
  SELECT address_ss58, era, ts,
         CASE WHEN json_type(pv, '$.targets') = 'ARRAY'
              THEN list_transform(CAST(json_extract(pv, '$.targets[*]') AS JSON[]),
                                  lambda x: json_extract_string(x, '$'))
              ELSE CAST([] AS VARCHAR[]) END AS l
  FROM nom),
cut AS (
  SELECT *, list_position(list_transform(range(1, len(l) + 1),
                                         lambda i: i > 1 AND l[i] IS NULL), true) AS stop
  FROM parsed),
lists AS (
  SELECT address_ss58, era, ts,
         CASE WHEN stop IS NOT NULL THEN l[1:stop - 1] ELSE l END AS l2 FROM cut),
edges AS (
  SELECT address_ss58 AS nominator, era, ts,
         CAST(timezone('UTC', ts) AS DATE) AS date,
         replace(t, '"', '') AS target
  FROM lists, UNNEST(CASE WHEN len(l2) = 0 THEN [NULL::VARCHAR] ELSE l2 END) AS u(t))
"""

_METRICS = """
stakers AS (SELECT * FROM raw WHERE storage = 'ErasStakers'),
metrics AS (
  SELECT era, ts, address_ss58 AS validator, validator_total IS NOT NULL AS validator_is_active,
         validator_total, validator_own, validator_commission, validator_reward_shares,
         validator_reward_points, validator_staking_rewards,
         365 * validator_staking_rewards / NULLIF(validator_total, 0) AS validator_staking_apr,
         365 * (1 - validator_commission) * validator_staking_rewards / NULLIF(validator_total, 0)
           AS validator_effective_staking_apr
  FROM stakers),
eras AS (
  SELECT era, ts, sum(validator_staking_rewards) / count(*) AS avg_validator_staking_rewards,
         sum(validator_staking_rewards) AS total_era_rewards,
         count(*) AS active_validator_cnt
  FROM stakers WHERE validator_total IS NOT NULL GROUP BY era, ts),
normalized AS (
  SELECT m.*, e.avg_validator_staking_rewards,
         CASE WHEN m.validator_staking_rewards IS NOT NULL
              THEN 365 * (1 - m.validator_commission) * e.avg_validator_staking_rewards
                   / NULLIF(m.validator_total, 0) END AS validator_normalized_staking_apr
  FROM metrics m LEFT JOIN eras e ON m.era = e.era AND m.ts = e.ts)
"""

_NOMINATIONS = """
nominations AS (
  SELECT target AS validator, era, ts, date,
         string_agg(nominator, ',' ORDER BY nominator) AS nominators,
         count(*) AS nominatorcnt
  FROM edges GROUP BY target, era, ts, date)
"""

_MART = """
mart AS (
  SELECT n.validator, n.era, n.ts, n.date, v.validator_is_active, v.validator_total,
         v.validator_own, v.validator_commission, v.validator_reward_shares,
         v.validator_reward_points, v.validator_staking_rewards, v.validator_staking_apr,
         v.validator_effective_staking_apr, v.validator_normalized_staking_apr,
         n.nominatorcnt, n.nominators
  FROM nominations n LEFT JOIN normalized v
    ON n.validator = v.validator AND n.era = v.era AND n.ts = v.ts)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


_MART_CTES = (_DISTINCT_RAW, _EDGES, _METRICS, _NOMINATIONS, _MART)

NOMINATION_EDGES_SQL = _with(_DISTINCT_RAW, _EDGES) + "SELECT * FROM edges"

VALIDATOR_NOMINATIONS_SQL = (
    _with(_DISTINCT_RAW, _EDGES, _NOMINATIONS)
    + "SELECT validator, era, ts, date, nominators, nominatorcnt FROM nominations"
)

ERA_REWARD_SUMMARY_SQL = _with(_DISTINCT_RAW, _METRICS) + "SELECT * FROM eras"

VALIDATOR_ERA_METRICS_SQL = _with(_DISTINCT_RAW, _METRICS) + "SELECT * FROM metrics"

VALIDATOR_METRICS_NORMALIZED_SQL = _with(_DISTINCT_RAW, _METRICS) + "SELECT * FROM normalized"

VALIDATOR_MART_SQL = _with(*_MART_CTES) + "SELECT * FROM mart"

_FIRST_DAY = "(SELECT min(CAST(timezone('UTC', ts) AS DATE)) FROM stakings_raw)"

_PROBE_WINDOW = (
    f"CAST(timezone('UTC', ts) AS DATE) BETWEEN {_FIRST_DAY} + 3 AND {_FIRST_DAY} + 9"
)

EXTRACT_DATE_WINDOW_SQL = f"SELECT * FROM stakings_raw WHERE {_PROBE_WINDOW}"

WINDOW_FINGERPRINT_SQL = (
    "SELECT max(ts) AS max_ts, min(ts) AS min_ts, count(*) AS num_records "
    f"FROM stakings_raw WHERE {_PROBE_WINDOW}"
)

_TS_TEXT = (
    "strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN microsecond(timezone('UTC', ts)) % 1000000 <> 0 THEN "
    "'.' || rtrim(lpad(CAST(microsecond(timezone('UTC', ts)) % 1000000 AS VARCHAR), 6, '0'), '0') "
    "ELSE '' END"
)

_ROW_HASH = (
    "sha256(concat_ws('|', CAST(block_number AS VARCHAR), block_hash, "
    f"CASE WHEN ts IS NOT NULL THEN {_TS_TEXT} END, address_pubkey))"
)

ROW_KEYS_SQL = (
    "SELECT block_number, block_hash, ts, address_pubkey, storage, "
    "CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, "
    "CAST(month(timezone('UTC', ts)) AS INTEGER) AS month, "
    "CAST(timezone('UTC', ts) AS DATE) AS date, "
    f"{_ROW_HASH} AS unique_hash FROM stakings_raw"
)

LOAD_STAKINGS_LAKE_SQL = (
    "SELECT *, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, "
    "CAST(month(timezone('UTC', ts)) AS INTEGER) AS month, "
    "CAST(timezone('UTC', ts) AS DATE) AS date, "
    f"{_ROW_HASH} AS unique_hash FROM (SELECT DISTINCT * FROM stakings_raw)"
)

LAKE_SCAN_WINDOW_SQL = f"SELECT * FROM ({LOAD_STAKINGS_LAKE_SQL}) WHERE {_PROBE_WINDOW}"

UNIFIED_STAKE_ROWS_SQL = """
SELECT DISTINCT * FROM (
  SELECT * FROM stakings_raw
  UNION ALL BY NAME
  SELECT * FROM stakings_legacy)
"""

DEDUPE_RAW_RECORDS_SQL = "SELECT *, count(*) AS copies FROM stakings_raw GROUP BY ALL"

MART_DATE_BOUNDS_SQL = _with(*_MART_CTES) + "SELECT min(date) AS min_date, max(date) AS max_date FROM mart"

MART_DATE_RANGE_SQL = (
    _with(*_MART_CTES)
    + "SELECT * FROM mart WHERE date BETWEEN (SELECT max(date) FROM mart) - 6 AND (SELECT max(date) FROM mart)"
)

AVG_STAKE_SNAPSHOT_SQL = (
    _with(*_MART_CTES)
    + "SELECT era, avg(validator_total) AS avg_total_stake FROM mart "
    "WHERE date = (SELECT max(date) FROM mart) GROUP BY era"
)

AVG_STAKE_TREND_SQL = (
    _with(*_MART_CTES)
    + "SELECT era, date, avg(validator_total) AS avg_total_stake FROM mart GROUP BY era, date"
)

ACTIVE_INACTIVE_BY_DATE_SQL = (
    _with(*_MART_CTES)
    + "SELECT date, count(*) FILTER (WHERE validator_is_active) AS active_cnt, "
    "count(*) FILTER (WHERE validator_is_active IS NOT TRUE) AS inactive_cnt FROM mart GROUP BY date"
)

REWARDS_BY_VALIDATOR_SQL = (
    _with(*_MART_CTES)
    + "SELECT validator, sum(validator_staking_rewards) AS total_rewards FROM mart "
    "WHERE validator IS NOT NULL AND validator_staking_rewards IS NOT NULL GROUP BY validator"
)

COMMISSION_ROWS_SQL = (
    _with(*_MART_CTES)
    + "SELECT * FROM mart WHERE validator IS NOT NULL AND validator_commission IS NOT NULL"
)

TOP_COMMISSION_SQL = (
    _with(*_MART_CTES)
    + "SELECT row_number() OVER (ORDER BY validator_commission DESC, validator, era, ts) AS position, "
    "validator, validator_commission FROM mart "
    "WHERE validator IS NOT NULL AND validator_commission IS NOT NULL "
    "ORDER BY validator_commission DESC, validator, era, ts LIMIT 10"
)

BOTTOM_COMMISSION_SQL = (
    _with(*_MART_CTES)
    + "SELECT row_number() OVER (ORDER BY validator_commission, validator, era, ts) AS position, "
    "validator, validator_commission FROM mart "
    "WHERE validator IS NOT NULL AND validator_commission IS NOT NULL "
    "ORDER BY validator_commission, validator, era, ts LIMIT 10"
)

_TOP_REWARDS = """
totals AS (
  SELECT validator, sum(validator_staking_rewards) AS total_rewards FROM mart
  WHERE validator IS NOT NULL AND validator_staking_rewards IS NOT NULL GROUP BY validator),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_rewards DESC, validator) AS r FROM totals),
top_other AS (
  SELECT validator, substr(validator, 1, 5) AS label, total_rewards FROM ranked WHERE r <= 10
  UNION ALL
  SELECT NULL, 'Other', coalesce((SELECT sum(total_rewards) FROM ranked WHERE r > 10), 0.0))
"""

TOP_REWARDS_WITH_OTHER_SQL = _with(*_MART_CTES, _TOP_REWARDS) + "SELECT * FROM top_other"

REWARD_SHARE_PCT_SQL = (
    _with(*_MART_CTES, _TOP_REWARDS)
    + "SELECT *, 100 * total_rewards / NULLIF(sum(total_rewards) OVER (), 0) AS share_pct FROM top_other"
)

TOP_NORMALIZED_APR_WITH_OTHER_SQL = _with(*_MART_CTES) + """
SELECT validator, label, validator_normalized_staking_apr FROM (
  SELECT validator, substr(validator, 1, 5) AS label, validator_normalized_staking_apr,
         row_number() OVER (ORDER BY validator_normalized_staking_apr DESC, validator, era, ts) AS r
  FROM mart WHERE validator_normalized_staking_apr IS NOT NULL) WHERE r <= 10
UNION ALL
SELECT NULL, 'Other', coalesce(sum(validator_normalized_staking_apr), 0.0) FROM (
  SELECT validator_normalized_staking_apr,
         row_number() OVER (ORDER BY validator_normalized_staking_apr DESC, validator, era, ts) AS r
  FROM mart WHERE validator_normalized_staking_apr IS NOT NULL) WHERE r > 10
"""

NOMINATORS_VS_STAKE_SQL = _with(*_MART_CTES) + "SELECT nominatorcnt, validator_total FROM mart"

VALIDATOR_STAKE_CHANGES_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT validator, era, ts,
       lag(ts) OVER w AS prev_ts, validator_total, lag(validator_total) OVER w AS prev_total,
       validator_total - lag(validator_total) OVER w AS stake_change
FROM metrics WINDOW w AS (PARTITION BY validator ORDER BY ts)
"""

COMMISSION_CHANGE_EVENTS_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT * FROM (
  SELECT validator, era, ts, lag(validator_commission) OVER (PARTITION BY validator ORDER BY ts)
         AS prev_commission, validator_commission FROM metrics)
WHERE prev_commission IS NOT NULL AND validator_commission IS NOT NULL
  AND prev_commission <> validator_commission
"""

COMMISSION_PERIODS_SQL = _with(_DISTINCT_RAW, _METRICS) + """
, c AS (SELECT * FROM metrics WHERE validator_commission IS NOT NULL),
flags AS (SELECT *, CASE WHEN lag(validator_commission) OVER (PARTITION BY validator ORDER BY ts)
                           = validator_commission THEN 0 ELSE 1 END AS s FROM c),
g AS (SELECT *, sum(s) OVER (PARTITION BY validator ORDER BY ts) AS p FROM flags)
SELECT validator, any_value(validator_commission) AS validator_commission,
       arg_min(era, ts) AS from_era, min(ts) AS from_ts, arg_max(era, ts) AS to_era, max(ts) AS to_ts,
       count(*) AS row_cnt
FROM g GROUP BY validator, p
"""

VALIDATOR_ACTIVE_STREAKS_SQL = _with(_DISTINCT_RAW) + """
, a AS (SELECT DISTINCT address_ss58 AS validator, era FROM raw
        WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL),
r AS (SELECT *, era - row_number() OVER (PARTITION BY validator ORDER BY era) AS g FROM a),
s AS (SELECT validator, min(era) AS s0, max(era) AS s1, count(*) AS n FROM r GROUP BY validator, g),
b AS (SELECT *, row_number() OVER (PARTITION BY validator ORDER BY n DESC, s0) AS k,
             sum(n) OVER (PARTITION BY validator) AS active_eras FROM s)
SELECT validator, active_eras, n AS longest_streak, s0 AS streak_start_era, s1 AS streak_end_era
FROM b WHERE k = 1
"""

ROLLING_EFFECTIVE_APR_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT a.validator, a.era, a.ts, avg(b.validator_effective_staking_apr) AS rolling_effective_apr,
       count(b.validator_effective_staking_apr) AS rolling_values
FROM metrics a JOIN metrics b
  ON a.validator = b.validator AND b.era BETWEEN a.era - 6 AND a.era
GROUP BY a.validator, a.era, a.ts, a.validator_total, a.validator_commission, a.validator_own
"""

VALIDATOR_LIFETIME_SUMMARY_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT validator, min(era) AS first_era, max(era) AS last_era, count(*) AS snapshots,
       count(*) FILTER (WHERE validator_is_active) AS active_snapshots,
       sum(validator_staking_rewards) AS total_rewards,
       avg(validator_effective_staking_apr) AS mean_effective_apr,
       min(validator_commission) AS min_commission, max(validator_commission) AS max_commission
FROM metrics GROUP BY validator
"""

_ACTIVE = (
    "active AS (SELECT * FROM raw WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL)"
)

DAILY_STAKING_TOTALS_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, count(DISTINCT era) AS eras,
       count(DISTINCT ts) AS snapshots, count(*) AS active_rows,
       sum(validator_total) AS total_stake, sum(validator_staking_rewards) AS total_rewards
FROM active GROUP BY 1
"""

ACTIVE_SET_CHANGES_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
, s AS (SELECT DISTINCT era, address_ss58 AS v FROM active)
SELECT e.era,
       (SELECT count(*) FROM s x WHERE x.era = e.era) AS active_cnt,
       (SELECT count(*) FROM s x WHERE x.era = e.era
          AND x.v NOT IN (SELECT v FROM s y WHERE y.era = e.era - 1)) AS entered_cnt,
       (SELECT count(*) FROM s y WHERE y.era = e.era - 1
          AND y.v NOT IN (SELECT v FROM s x WHERE x.era = e.era)) AS exited_cnt
FROM (SELECT DISTINCT era FROM s) e
"""

STAKE_RANK_PER_SNAPSHOT_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
SELECT a.address_ss58 AS validator, a.era, a.ts, a.validator_total,
       1 + (SELECT count(*) FROM active b WHERE b.era = a.era AND b.ts = a.ts
              AND b.validator_total > a.validator_total) AS stake_rank,
       (SELECT count(*) FROM active b WHERE b.era = a.era AND b.ts = a.ts) AS active_in_snapshot
FROM active a
"""

NAKAMOTO_COEFFICIENT_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
, r AS (SELECT era, ts, validator_total,
               row_number() OVER (PARTITION BY era, ts ORDER BY validator_total DESC) AS n,
               sum(validator_total) OVER (PARTITION BY era, ts ORDER BY validator_total DESC
                                          ROWS UNBOUNDED PRECEDING) AS cum,
               sum(validator_total) OVER (PARTITION BY era, ts) AS total_stake,
               count(*) OVER (PARTITION BY era, ts) AS active_cnt
        FROM active)
SELECT era, ts, any_value(total_stake) AS total_stake, any_value(active_cnt) AS active_cnt,
       CASE WHEN any_value(total_stake) <> 0 THEN min(n) FILTER (WHERE cum > total_stake / 3) END
         AS nakamoto
FROM r GROUP BY era, ts
"""

STAKE_GINI_BY_SNAPSHOT_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
, a AS (SELECT era, ts, validator_total AS x, row_number() OVER () AS id FROM active),
pairs AS (SELECT p.era, p.ts, sum(abs(p.x - q.x)) AS d FROM a p JOIN a q
            ON p.era = q.era AND p.ts = q.ts GROUP BY p.era, p.ts),
stats AS (SELECT era, ts, count(*) AS n, avg(x) AS mean_stake FROM a GROUP BY era, ts)
SELECT s.era, s.ts, s.n AS active_cnt, s.mean_stake,
       CASE WHEN s.mean_stake <> 0 THEN p.d / (2.0 * s.n * s.n * s.mean_stake) END AS gini
FROM stats s JOIN pairs p ON s.era = p.era AND s.ts = p.ts
"""

NETWORK_YIELD_BY_SNAPSHOT_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT era, ts, count(*) AS row_cnt, avg(validator_staking_apr) AS simple_mean_apr,
       sum(validator_staking_apr * validator_total) / NULLIF(sum(validator_total), 0)
         AS stake_weighted_apr
FROM metrics WHERE validator_staking_apr IS NOT NULL GROUP BY era, ts
"""

YIELD_BY_COMMISSION_SQL = _with(_DISTINCT_RAW, _METRICS) + """
SELECT validator_commission, count(*) AS row_cnt, avg(validator_staking_apr) AS mean_apr,
       avg(validator_effective_staking_apr) AS mean_effective_apr
FROM metrics WHERE validator_commission IS NOT NULL GROUP BY validator_commission
"""

REWARD_RATE_BY_SNAPSHOT_SQL = _with(_DISTINCT_RAW, _ACTIVE) + """
SELECT era, ts, count(*) AS paid_rows, sum(validator_staking_rewards) AS total_rewards,
       sum(validator_reward_points) AS total_points,
       sum(validator_staking_rewards) / NULLIF(sum(validator_reward_points), 0) AS reward_per_point,
       min(validator_staking_rewards / validator_reward_points)
         FILTER (WHERE validator_reward_points > 0) AS min_rate,
       max(validator_staking_rewards / validator_reward_points)
         FILTER (WHERE validator_reward_points > 0) AS max_rate
FROM active WHERE validator_staking_rewards IS NOT NULL AND validator_reward_points IS NOT NULL
GROUP BY era, ts
"""

YIELD_OUTLIERS_SQL = _with(_DISTINCT_RAW, _METRICS) + """
, v AS (SELECT validator, era, ts, validator_staking_apr FROM metrics
        WHERE validator_staking_apr IS NOT NULL),
m AS (SELECT era, ts, median(validator_staking_apr) AS median_apr FROM v GROUP BY era, ts),
d AS (SELECT v.*, m.median_apr, abs(v.validator_staking_apr - m.median_apr) AS dev
      FROM v JOIN m USING (era, ts)),
mad AS (SELECT era, ts, median(dev) AS mad FROM d GROUP BY era, ts)
SELECT d.validator, d.era, d.ts, d.validator_staking_apr, d.median_apr, mad.mad
FROM d JOIN mad USING (era, ts) WHERE mad.mad > 0 AND d.dev > 3 * mad.mad
"""

TOP_VALIDATORS_BY_RECENT_YIELD_SQL = _with(_DISTINCT_RAW, _METRICS) + """
, recent AS (SELECT * FROM metrics WHERE era > (SELECT max(era) FROM metrics) - 7),
g AS (SELECT validator, avg(validator_effective_staking_apr) AS mean_effective_apr,
             count(validator_effective_staking_apr) AS value_cnt,
             max(validator_commission) AS max_commission
      FROM recent GROUP BY validator HAVING count(validator_effective_staking_apr) > 0)
SELECT row_number() OVER (ORDER BY mean_effective_apr DESC, validator) AS position, *
FROM g ORDER BY mean_effective_apr DESC, validator LIMIT 10
"""

ORPHAN_NOMINATION_TARGETS_SQL = _with(_DISTINCT_RAW, _EDGES) + """
SELECT target, era, ts, count(*) AS edge_cnt, count(DISTINCT nominator) AS nominator_cnt
FROM edges e WHERE target IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM raw r WHERE r.storage = 'ErasStakers' AND r.address_ss58 = e.target
    AND r.era = e.era AND r.ts = e.ts)
GROUP BY target, era, ts
"""

UNNOMINATED_VALIDATORS_SQL = _with(_DISTINCT_RAW, _EDGES) + """
SELECT address_ss58 AS validator, era, ts, validator_total IS NOT NULL AS validator_is_active,
       validator_total
FROM raw r WHERE storage = 'ErasStakers' AND NOT EXISTS (
  SELECT 1 FROM edges e WHERE e.target = r.address_ss58 AND e.era = r.era AND e.ts = r.ts)
"""

_ROW_EDGES = """
row_edges AS (
  SELECT address_ss58 AS nominator, era, ts,
         list_filter(CASE WHEN len(l2) = 0 THEN [NULL::VARCHAR] ELSE l2 END, lambda x: x IS NOT NULL)
           AS named
  FROM lists),
row_sets AS (
  SELECT nominator, era, ts,
         list_distinct(list_transform(named, lambda x: replace(x, '"', ''))) AS s,
         list_transform(named, lambda x: replace(x, '"', '')) AS all_named
  FROM row_edges)
"""

NOMINATOR_TARGET_COUNTS_SQL = _with(_DISTINCT_RAW, _EDGES, _ROW_EDGES) + """
SELECT era, ts, len(all_named) AS n_targets, count(*) AS nominator_rows
FROM row_sets GROUP BY era, ts, len(all_named)
"""

NOMINATOR_TARGET_CHURN_SQL = _with(_DISTINCT_RAW, _EDGES, _ROW_EDGES) + """
, w AS (SELECT *, lag(ts) OVER (PARTITION BY nominator ORDER BY ts) AS prev_ts,
               lag(s) OVER (PARTITION BY nominator ORDER BY ts) AS prev_s FROM row_sets)
SELECT nominator, era, ts, prev_ts,
       len(list_filter(s, lambda x: NOT list_contains(prev_s, x))) AS added_cnt,
       len(list_filter(prev_s, lambda x: NOT list_contains(s, x))) AS removed_cnt,
       len(list_filter(s, lambda x: list_contains(prev_s, x))) AS kept_cnt
FROM w WHERE prev_ts IS NOT NULL
"""

CO_NOMINATED_PAIRS_SQL = _with(_DISTINCT_RAW, _EDGES, _ROW_EDGES) + """
, u AS (SELECT row_number() OVER () AS rid, s FROM row_sets),
m AS (SELECT rid, unnest(s) AS v FROM u)
SELECT a.v AS validator_a, b.v AS validator_b, count(*) AS shared_rows
FROM m a JOIN m b ON a.rid = b.rid AND a.v < b.v
GROUP BY 1, 2 ORDER BY shared_rows DESC, validator_a, validator_b LIMIT 100
"""

DISTINCT_BACKERS_PER_VALIDATOR_SQL = _with(_DISTINCT_RAW, _EDGES) + """
SELECT target AS validator, count(DISTINCT nominator) AS distinct_nominators, count(*) AS edges,
       count(DISTINCT (era, ts)) AS snapshots
FROM edges WHERE target IS NOT NULL GROUP BY target
"""

NOMINATOR_YIELD_ESTIMATE_SQL = _with(_DISTINCT_RAW, _EDGES, _METRICS) + """
SELECT e.nominator, e.era, e.ts, count(m.validator_effective_staking_apr) AS edges_with_yield,
       avg(m.validator_effective_staking_apr) AS mean_effective_apr
FROM edges e LEFT JOIN metrics m ON m.validator = e.target AND m.era = e.era AND m.ts = e.ts
GROUP BY e.nominator, e.era, e.ts
"""

EXPOSURE_BACKER_STAKES_SQL = _with(_DISTINCT_RAW) + """
, s AS (SELECT address_ss58, era, ts, pv FROM raw WHERE storage = 'ErasStakers'
        AND json_type(pv, '$.others') = 'ARRAY'),
e AS (SELECT address_ss58, era, ts,
             unnest(CAST(json_extract(pv, '$.others[*]') AS JSON[])) AS el,
             generate_subscripts(CAST(json_extract(pv, '$.others[*]') AS JSON[]), 1) - 1 AS position
      FROM s)
SELECT address_ss58 AS validator, era, ts, CAST(position AS INTEGER) AS position,
       json_extract_string(el, '$.who') AS who,
       CASE WHEN regexp_full_match(trim(json_extract_string(el, '$.value')), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(el, '$.value')) AS BIGINT) END AS value
FROM e
"""

SNAPSHOT_QUALITY_REPORT_SQL = """
WITH allrows AS (SELECT era, ts, count(*) AS row_cnt FROM stakings_raw GROUP BY era, ts),
""" + ",\n".join(c.strip() for c in (_DISTINCT_RAW, _EDGES)) + """,
d AS (SELECT era, ts, count(*) AS distinct_cnt,
             count(*) FILTER (WHERE storage = 'ErasStakers') AS stakers_rows,
             count(*) FILTER (WHERE storage = 'ErasStakers' AND validator_total IS NULL)
               AS inactive_rows,
             count(*) FILTER (WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL
                              AND validator_staking_rewards IS NULL) AS unpaid_rows,
             count(*) FILTER (WHERE storage = 'Nominators') AS nominator_rows,
             count(*) FILTER (WHERE storage = 'Nominators' AND (len(l) = 0 OR l[1] IS NULL))
               AS no_target_rows
      FROM (SELECT r.*, p.l FROM raw r LEFT JOIN parsed p
              ON r.storage = 'Nominators' AND p.address_ss58 = r.address_ss58
             AND p.era = r.era AND p.ts = r.ts) GROUP BY era, ts)
SELECT a.era, a.ts, a.row_cnt, a.row_cnt - d.distinct_cnt AS repeated_rows, d.stakers_rows,
       d.inactive_rows, d.unpaid_rows, d.nominator_rows, d.no_target_rows
FROM allrows a JOIN d USING (era, ts)
"""

POOL_MEMBERSHIP_BY_SNAPSHOT_SQL = _with(_DISTINCT_RAW) + """
SELECT nominationpools_id, era, ts, count(*) AS members, sum(member_bonded) AS bonded,
       count(*) FILTER (WHERE member_unbonded > 0) AS unbonding_members,
       sum(member_unbonded) AS unbonded
FROM raw WHERE storage = 'PoolMembers' AND nominationpools_id IS NOT NULL
GROUP BY nominationpools_id, era, ts
"""

POOL_MEMBER_FLOWS_SQL = _with(_DISTINCT_RAW) + """
, m AS (SELECT DISTINCT nominationpools_id AS p, ts, address_ss58 AS a FROM raw
        WHERE storage = 'PoolMembers' AND nominationpools_id IS NOT NULL),
snaps AS (SELECT nominationpools_id AS p, ts, max(era) AS era FROM raw
          WHERE storage = 'PoolMembers' AND nominationpools_id IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, lag(ts) OVER (PARTITION BY p ORDER BY ts) AS prev_ts FROM snaps)
SELECT o.p AS nominationpools_id, o.era, o.ts, o.prev_ts,
       (SELECT count(*) FROM m x WHERE x.p = o.p AND x.ts = o.ts AND x.a NOT IN
          (SELECT a FROM m y WHERE y.p = o.p AND y.ts = o.prev_ts)) AS joined_cnt,
       (SELECT count(*) FROM m y WHERE y.p = o.p AND y.ts = o.prev_ts AND y.a NOT IN
          (SELECT a FROM m x WHERE x.p = o.p AND x.ts = o.ts)) AS left_cnt,
       (SELECT count(*) FROM m x WHERE x.p = o.p AND x.ts = o.ts) AS members
FROM o WHERE o.prev_ts IS NOT NULL
"""

STREAM_VALIDATOR_NOMINATIONS_SQL = (
    _with(_DISTINCT_RAW, _EDGES)
    + "SELECT target AS validator, era, ts, count(*) AS nominatorcnt FROM edges GROUP BY target, era, ts"
)

NOMINATION_COMPONENTS_SQL = """
WITH RECURSIVE """ + ",\n".join(c.strip() for c in (_DISTINCT_RAW, _EDGES)) + """,
links AS (SELECT DISTINCT era, ts, nominator AS a, target AS b FROM edges
          WHERE target IS NOT NULL AND nominator <> target),
sym AS (SELECT era, ts, a, b FROM links UNION SELECT era, ts, b, a FROM links),
nodes AS (SELECT DISTINCT era, ts, nominator AS node FROM edges
          UNION SELECT DISTINCT era, ts, target FROM edges WHERE target IS NOT NULL),
reach(era, ts, node, other) AS (
  SELECT era, ts, node, node FROM nodes
  UNION
  SELECT r.era, r.ts, r.node, s.b FROM reach r JOIN sym s
    ON r.era = s.era AND r.ts = s.ts AND r.other = s.a),
comp AS (SELECT era, ts, node, min(other) AS component FROM reach GROUP BY era, ts, node)
SELECT node, era, ts, component, count(*) OVER (PARTITION BY era, ts, component) AS component_size
FROM comp
"""

def _lake_rows(table: str) -> str:
    return (
        "SELECT *, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, "
        "CAST(month(timezone('UTC', ts)) AS INTEGER) AS month, "
        "CAST(timezone('UTC', ts) AS DATE) AS date, "
        f"{_ROW_HASH} AS unique_hash FROM (SELECT DISTINCT * FROM {table})"
    )


def _lake_column_list() -> list[str]:
    from stakelake.schema import LAKE_COLUMNS

    return list(LAKE_COLUMNS)


_MERGED_LAKE = (
    f"merged AS (SELECT "
    + ", ".join(f"coalesce(n.{c}, o.{c}) AS {c}" for c in _lake_column_list())
    + f" FROM ({_lake_rows('stakings_delta')}) n FULL OUTER JOIN ({_lake_rows('stakings_raw')}) o "
    "ON n.unique_hash = o.unique_hash)"
)

MERGE_REVISIONS_INTO_LAKE_SQL = _with(_MERGED_LAKE) + "SELECT * FROM merged"

INCREMENTAL_MART_REFRESH_SQL = (
    _with(_MERGED_LAKE, "raw AS (SELECT * FROM merged)", _EDGES, _METRICS, _NOMINATIONS, _MART)
    + "SELECT * FROM mart"
)

NEEDS_REFRESH_SQL = """
WITH d AS (SELECT DISTINCT * FROM stakings_delta),
w AS (SELECT min(CAST(timezone('UTC', ts) AS DATE)) AS lo,
             max(CAST(timezone('UTC', ts) AS DATE)) AS hi FROM d),
l AS (SELECT DISTINCT * FROM stakings_raw),
s AS (SELECT max(ts) AS mx, min(ts) AS mn, count(*) AS c FROM d, w
      WHERE CAST(timezone('UTC', d.ts) AS DATE) BETWEEN w.lo AND w.hi),
k AS (SELECT max(ts) AS mx, min(ts) AS mn, count(*) AS c FROM l, w
      WHERE CAST(timezone('UTC', l.ts) AS DATE) BETWEEN w.lo AND w.hi)
SELECT s.mx AS source_max_ts, s.mn AS source_min_ts, s.c AS source_count,
       k.mx AS lake_max_ts, k.mn AS lake_min_ts, k.c AS lake_count,
       (SELECT count(*) FROM l) = 0 OR s.mx IS DISTINCT FROM k.mx OR s.mn IS DISTINCT FROM k.mn
         OR s.c <> k.c AS needs_refresh
FROM s, k
"""

TOTAL_STAKE_RECONCILIATION_SQL = _with(_DISTINCT_RAW) + """
SELECT era, ts,
       max(total_staked) FILTER (WHERE storage = 'ErasTotalStake') AS network_total_stake,
       sum(validator_total) FILTER (WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL)
         AS exported_stake,
       count(*) FILTER (WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL) AS active_cnt,
       sum(validator_total) FILTER (WHERE storage = 'ErasStakers' AND validator_total IS NOT NULL)
         / NULLIF(max(total_staked) FILTER (WHERE storage = 'ErasTotalStake'), 0) AS coverage
FROM raw WHERE storage IN ('ErasStakers', 'ErasTotalStake') GROUP BY era, ts
"""

EXPOSURE_VS_NOMINATIONS_SQL = (
    "WITH b AS (" + EXPOSURE_BACKER_STAKES_SQL + "), "
    + ",\n".join(c.strip() for c in (_DISTINCT_RAW, _EDGES))
    + """,
named AS (SELECT DISTINCT target, era, ts, nominator FROM edges WHERE target IS NOT NULL)
SELECT b.validator, b.era, b.ts, count(*) AS backers,
       count(*) FILTER (WHERE n.nominator IS NOT NULL) AS backers_nominating,
       sum(CAST(b.value AS DECIMAL(38, 0))) AS backer_stake,
       sum(CAST(b.value AS DECIMAL(38, 0))) FILTER (WHERE n.nominator IS NOT NULL)
         AS backer_stake_nominating
FROM b LEFT JOIN named n ON n.target = b.validator AND n.era = b.era AND n.ts = b.ts
  AND n.nominator = b.who
GROUP BY b.validator, b.era, b.ts
"""
)

POOL_COMMISSION_HISTORY_SQL = _with(_DISTINCT_RAW) + """
, p AS (SELECT nominationpools_id, era, ts, nominationpools_commission FROM raw
        WHERE storage = 'BondedPools' AND nominationpools_id IS NOT NULL
          AND nominationpools_commission IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(nominationpools_commission) OVER
                          (PARTITION BY nominationpools_id ORDER BY ts) = nominationpools_commission
                     THEN 0 ELSE 1 END AS s FROM p),
g AS (SELECT *, sum(s) OVER (PARTITION BY nominationpools_id ORDER BY ts) AS k FROM f)
SELECT nominationpools_id, any_value(nominationpools_commission) AS nominationpools_commission,
       arg_min(era, ts) AS from_era, min(ts) AS from_ts, arg_max(era, ts) AS to_era,
       max(ts) AS to_ts, count(*) AS row_cnt
FROM g GROUP BY nominationpools_id, k
"""

def _revision_audit_sql() -> str:
    from stakelake.schema import RAW_COLUMNS

    changed = ", ".join(
        f"CASE WHEN n.{c} IS NOT NULL AND n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END"
        for c in RAW_COLUMNS
    )
    cleared = ", ".join(
        f"CASE WHEN n.{c} IS NULL AND o.{c} IS NOT NULL THEN '{c}' END" for c in RAW_COLUMNS
    )
    return (
        f"WITH n AS ({_lake_rows('stakings_delta')}), o AS ({_lake_rows('stakings_raw')}), "
        "a AS (SELECT n.unique_hash, n.storage, n.address_ss58, n.era, n.ts, "
        f"list_sort(list_filter([{changed}], lambda x: x IS NOT NULL)) AS changed_columns, "
        f"list_sort(list_filter([{cleared}], lambda x: x IS NOT NULL)) AS cleared_columns "
        "FROM n JOIN o ON n.unique_hash = o.unique_hash) "
        "SELECT * FROM a WHERE len(changed_columns) > 0 OR len(cleared_columns) > 0"
    )


REVISION_AUDIT_SQL = _revision_audit_sql()

VALIDATOR_PAYOUT_DELAY_SQL = """
WITH snapshots AS (
  SELECT address_ss58 AS validator, era, ts FROM stakings_raw WHERE storage = 'ErasStakers'
  GROUP BY ALL HAVING count(validator_total) > 0 AND count(validator_staking_rewards) = 0),
delays AS (
  SELECT validator, CASE WHEN EXISTS (
           SELECT 1 FROM stakings_delta d
           WHERE d.storage = 'ErasStakers' AND d.address_ss58 = s.validator AND d.era = s.era
             AND d.ts = s.ts AND d.validator_staking_rewards IS NOT NULL)
         THEN (SELECT max(era) FROM stakings_delta) - era END AS delay
  FROM snapshots s)
SELECT validator, count(*) AS unpaid_snapshots, count(delay) AS paid_later, min(delay) AS min_delay,
       max(delay) AS max_delay, avg(delay) AS mean_delay
FROM delays GROUP BY validator
"""

NOMINATOR_PAYOUT_STATEMENT_SQL = _with(_MERGED_LAKE) + """
SELECT who AS backer, year, month, count(DISTINCT era) AS eras, count(DISTINCT v) AS validators,
       sum(earned) AS reward
FROM (
  SELECT address_ss58 AS v, era, year, month, json_extract_string(o, '$.who') AS who,
         (1 - validator_commission) * validator_staking_rewards
           * TRY_CAST(json_extract_string(o, '$.value') AS BIGINT)
           / NULLIF(TRY_CAST(json_extract_string(pv, '$.total') AS BIGINT), 0) AS earned
  FROM (SELECT *, max(ts) OVER (PARTITION BY address_ss58, era) AS last_ts FROM merged
        WHERE storage = 'ErasStakers' AND validator_staking_rewards IS NOT NULL
          AND validator_commission IS NOT NULL) paid,
       UNNEST(CAST(json_extract(pv, '$.others[*]') AS JSON[])) AS u(o)
  WHERE ts = last_ts)
WHERE who IS NOT NULL AND earned IS NOT NULL GROUP BY ALL
"""

COMMISSION_RAISED_AFTER_NOMINATION_SQL = _with(_DISTINCT_RAW, _EDGES) + """
, c AS (
  SELECT address_ss58 AS v, era, last(validator_commission ORDER BY ts, validator_commission) AS c
  FROM (SELECT address_ss58, era, ts, validator_commission, storage FROM stakings_raw UNION ALL
        SELECT address_ss58, era, ts, validator_commission, storage FROM stakings_legacy)
  WHERE storage = 'ErasStakers' AND validator_commission IS NOT NULL GROUP BY ALL),
n AS (
  SELECT e.nominator, e.target, r.submitted_in, max(e.era) AS last_era
  FROM edges e JOIN nom r ON r.address_ss58 = e.nominator AND r.era = e.era AND r.ts = e.ts
  WHERE e.target IS NOT NULL AND r.submitted_in IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, coalesce((SELECT max(era) FROM c WHERE v = target AND era <= submitted_in),
                     (SELECT min(era) FROM c WHERE v = target)) AS base FROM n),
r AS (
  SELECT b.*, o.c AS old_commission, min(x.era) AS raised_era
  FROM b JOIN c o ON o.v = target AND o.era = base
  JOIN c x ON x.v = target AND x.era > base AND x.era <= last_era AND x.c > o.c GROUP BY ALL)
SELECT nominator, target AS validator, submitted_in, last_era, old_commission, raised_era, c.c AS new_commission
FROM r JOIN c ON c.v = target AND c.era = raised_era
"""

BACKTEST_TOP_YIELD_PICKS_SQL = _with(_DISTINCT_RAW, _METRICS) + """
, y AS (
  SELECT validator, era, avg(validator_effective_staking_apr) AS y FROM metrics
  WHERE validator_effective_staking_apr IS NOT NULL GROUP BY ALL),
t AS (SELECT era, avg(y) AS network_yield FROM y GROUP BY era),
scores AS (
  SELECT t.era, y.validator, avg(y.y) AS score FROM t JOIN y ON y.era BETWEEN t.era - 7 AND t.era - 1
  GROUP BY ALL),
picks AS (
  SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY era ORDER BY score DESC, validator) <= 10)
SELECT p.era, count(*) AS picks, count(y.y) AS picks_with_yield, avg(y.y) AS picked_yield,
       any_value(network_yield) AS network_yield
FROM picks p JOIN t ON t.era = p.era LEFT JOIN y ON y.validator = p.validator AND y.era = p.era
GROUP BY p.era
"""

SILENT_VALIDATORS_SQL = """
WITH stakers AS (SELECT * FROM stakings_raw WHERE storage = 'ErasStakers'),
eras AS (SELECT DISTINCT era FROM stakers),
active AS (SELECT DISTINCT address_ss58 AS validator, era FROM stakers WHERE validator_total IS NOT NULL),
silences AS (
  SELECT a.validator, a.era AS last_active_era,
         (SELECT min(b.era) FROM active b WHERE b.validator = a.validator AND b.era > a.era) AS returned_era
  FROM active a)
SELECT validator, last_active_era, count(*) AS silent_eras, returned_era
FROM silences JOIN eras ON era > last_active_era AND (returned_era IS NULL OR era < returned_era)
GROUP BY ALL HAVING count(*) >= 2
"""

REFERENCE_SQL = {
    "validator_payout_delay": VALIDATOR_PAYOUT_DELAY_SQL,
    "nominator_payout_statement": NOMINATOR_PAYOUT_STATEMENT_SQL,
    "commission_raised_after_nomination": COMMISSION_RAISED_AFTER_NOMINATION_SQL,
    "backtest_top_yield_picks": BACKTEST_TOP_YIELD_PICKS_SQL,
    "nomination_edges": NOMINATION_EDGES_SQL,
    "validator_nominations": VALIDATOR_NOMINATIONS_SQL,
    "era_reward_summary": ERA_REWARD_SUMMARY_SQL,
    "validator_era_metrics": VALIDATOR_ERA_METRICS_SQL,
    "validator_metrics_normalized": VALIDATOR_METRICS_NORMALIZED_SQL,
    "build_validator_mart": VALIDATOR_MART_SQL,
    "extract_date_window": EXTRACT_DATE_WINDOW_SQL,
    "window_fingerprint": WINDOW_FINGERPRINT_SQL,
    "row_keys": ROW_KEYS_SQL,
    "load_stakings_lake": LOAD_STAKINGS_LAKE_SQL,
    "lake_scan_window": LAKE_SCAN_WINDOW_SQL,
    "unified_stake_rows": UNIFIED_STAKE_ROWS_SQL,
    "dedupe_raw_records": DEDUPE_RAW_RECORDS_SQL,
    "mart_date_bounds": MART_DATE_BOUNDS_SQL,
    "mart_date_range": MART_DATE_RANGE_SQL,
    "avg_stake_snapshot": AVG_STAKE_SNAPSHOT_SQL,
    "avg_stake_trend": AVG_STAKE_TREND_SQL,
    "active_inactive_by_date": ACTIVE_INACTIVE_BY_DATE_SQL,
    "rewards_by_validator": REWARDS_BY_VALIDATOR_SQL,
    "commission_rows": COMMISSION_ROWS_SQL,
    "top_commission": TOP_COMMISSION_SQL,
    "bottom_commission": BOTTOM_COMMISSION_SQL,
    "top_rewards_with_other": TOP_REWARDS_WITH_OTHER_SQL,
    "reward_share_pct": REWARD_SHARE_PCT_SQL,
    "top_normalized_apr_with_other": TOP_NORMALIZED_APR_WITH_OTHER_SQL,
    "nominators_vs_stake": NOMINATORS_VS_STAKE_SQL,
    "validator_stake_changes": VALIDATOR_STAKE_CHANGES_SQL,
    "commission_change_events": COMMISSION_CHANGE_EVENTS_SQL,
    "commission_periods": COMMISSION_PERIODS_SQL,
    "validator_active_streaks": VALIDATOR_ACTIVE_STREAKS_SQL,
    "rolling_effective_apr": ROLLING_EFFECTIVE_APR_SQL,
    "validator_lifetime_summary": VALIDATOR_LIFETIME_SUMMARY_SQL,
    "daily_staking_totals": DAILY_STAKING_TOTALS_SQL,
    "active_set_changes": ACTIVE_SET_CHANGES_SQL,
    "stake_rank_per_snapshot": STAKE_RANK_PER_SNAPSHOT_SQL,
    "nakamoto_coefficient": NAKAMOTO_COEFFICIENT_SQL,
    "stake_gini_by_snapshot": STAKE_GINI_BY_SNAPSHOT_SQL,
    "network_yield_by_snapshot": NETWORK_YIELD_BY_SNAPSHOT_SQL,
    "yield_by_commission": YIELD_BY_COMMISSION_SQL,
    "reward_rate_by_snapshot": REWARD_RATE_BY_SNAPSHOT_SQL,
    "yield_outliers": YIELD_OUTLIERS_SQL,
    "top_validators_by_recent_yield": TOP_VALIDATORS_BY_RECENT_YIELD_SQL,
    "orphan_nomination_targets": ORPHAN_NOMINATION_TARGETS_SQL,
    "unnominated_validators": UNNOMINATED_VALIDATORS_SQL,
    "nominator_target_counts": NOMINATOR_TARGET_COUNTS_SQL,
    "nominator_target_churn": NOMINATOR_TARGET_CHURN_SQL,
    "co_nominated_pairs": CO_NOMINATED_PAIRS_SQL,
    "distinct_backers_per_validator": DISTINCT_BACKERS_PER_VALIDATOR_SQL,
    "nominator_yield_estimate": NOMINATOR_YIELD_ESTIMATE_SQL,
    "exposure_backer_stakes": EXPOSURE_BACKER_STAKES_SQL,
    "snapshot_quality_report": SNAPSHOT_QUALITY_REPORT_SQL,
    "pool_membership_by_snapshot": POOL_MEMBERSHIP_BY_SNAPSHOT_SQL,
    "pool_member_flows": POOL_MEMBER_FLOWS_SQL,
    "stream_stakings_to_lake": LOAD_STAKINGS_LAKE_SQL,
    "stream_era_rewards": ERA_REWARD_SUMMARY_SQL,
    "stream_nomination_edges": NOMINATION_EDGES_SQL,
    "stream_validator_nominations": STREAM_VALIDATOR_NOMINATIONS_SQL,
    "stream_silent_validator_alerts": SILENT_VALIDATORS_SQL,
    "nomination_components": NOMINATION_COMPONENTS_SQL,
    "merge_revisions_into_lake": MERGE_REVISIONS_INTO_LAKE_SQL,
    "incremental_mart_refresh": INCREMENTAL_MART_REFRESH_SQL,
    "needs_refresh": NEEDS_REFRESH_SQL,
    "total_stake_reconciliation": TOTAL_STAKE_RECONCILIATION_SQL,
    "exposure_vs_nominations": EXPOSURE_VS_NOMINATIONS_SQL,
    "pool_commission_history": POOL_COMMISSION_HISTORY_SQL,
    "revision_audit": REVISION_AUDIT_SQL,
}
