"""Operators against brute-force Python versions on generated inputs."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stakelake.operators.nominations import nomination_edges, validator_nominations
from tests.fixtures import TS100, nominator, raw_df

# Made-up account ids, including ones that differ only in case or carry quotes.
IDS = ["1AAA", "1aaa", "1BBB", '"1CCC"', "1DDD", "é1EEE", "1ZZZ"]
element = st.one_of(st.sampled_from(IDS), st.none(), st.integers(0, 9))
target_lists = st.lists(element, max_size=8)


def expected_targets(pv):
    """Plain reading of the list rules: cut before the first null after position 0."""
    if pv is None:
        return [None]
    doc = json.loads(pv)
    items = doc.get("targets") if isinstance(doc, dict) else None
    if not isinstance(items, list) or not items:
        return [None]
    out = []
    for i, x in enumerate(items):
        if i > 0 and x is None:
            break
        if x is None:
            out.append(None)
        elif isinstance(x, str):
            out.append(x.replace('"', ""))
        else:
            out.append(json.dumps(x, separators=(",", ":")).replace('"', ""))
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), target_lists), min_size=1, max_size=12))
def test_edges_match_plain_reading(spark, lists):
    pvs = [None if t is None else json.dumps({"targets": t}) for t in lists]
    rows = [nominator(1, TS100 + dt.timedelta(seconds=i), f"N{i:03d}", pv) for i, pv in enumerate(pvs)]
    got = {}
    for r in nomination_edges(raw_df(spark, rows)).collect():
        got.setdefault(r["nominator"], []).append(r["target"])
    want = {f"N{i:03d}": expected_targets(pv) for i, pv in enumerate(pvs)}
    assert {k: sorted(map(str, v)) for k, v in got.items()} == {k: sorted(map(str, v)) for k, v in want.items()}


def test_hot_validator_list_is_exactly_sorted(spark):
    # Made-up edges: one validator named by 30,000 nominators spread over many prefixes.
    n = 30_000
    edges = spark.range(n).select(
        F.concat(F.lit("1"), F.sha2(F.col("id").cast("string"), 256).substr(1, 12)).alias("nominator"),
        F.lit(7).cast("long").alias("era"),
        F.lit(TS100).alias("ts"),
        F.lit(TS100.date()).alias("date"),
        F.when(F.col("id") % 10 == 0, F.lit("COLD")).otherwise(F.lit("HOT")).alias("target"),
    )
    rows = {r["validator"]: r for r in validator_nominations(edges).collect()}
    names = [r["nominator"] for r in edges.where("target = 'HOT'").collect()]
    assert rows["HOT"]["nominatorcnt"] == len(names)
    assert rows["HOT"]["nominators"] == ",".join(sorted(names, key=lambda s: s.encode("utf-8")))
    assert rows["COLD"]["nominatorcnt"] == n // 10
