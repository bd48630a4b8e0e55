"""The replay of scheduled requests against a plain-Python simulation of the same rules."""

import datetime as dt
import hashlib
import math
from collections import Counter

import pandas as pd
import pytest

from stakelake.plans.replay import replay_load_requests, replay_with_recovery
from stakelake.schema import RAW_COLUMNS
from stakelake.sources.lake import lake_scan
from stakelake.sources.tables import read_stakings, read_table
from tests.conftest import data_root


def missing(v):
    return v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)) or v is pd.NA


def ts_text(ts):
    ts = ts.tz_convert("UTC")
    text = ts.strftime("%Y-%m-%d %H:%M:%S")
    micros = ts.microsecond
    return text + ("." + f"{micros:06d}".rstrip("0") if micros else "")


def row_key(r):
    parts = [str(int(r["block_number"])) if not missing(r["block_number"]) else None,
             r["block_hash"], ts_text(r["ts"]) if not missing(r["ts"]) else None, r["address_pubkey"]]
    return hashlib.sha256("|".join(p for p in parts if p is not None).encode()).hexdigest()


def load(tables, name):
    df = pd.read_parquet(f"{tables}/{name}.parquet")
    for c in RAW_COLUMNS:
        if c not in df.columns:
            df[c] = None
    df = df[RAW_COLUMNS].astype(object).where(df[RAW_COLUMNS].notna(), None)
    return df


def simulate(tables, schedule="load_requests"):
    """One tuple per attempt: request, attempt, action, colliding rows, rows written, lake rows."""
    requests = pd.read_parquet(f"{tables}/{schedule}.parquet").sort_values(["requested_at", "request_id"])
    sources = {}
    lake = {}  # key -> row dict
    out = []
    for _, req in requests.iterrows():
        rid, start, end = int(req["request_id"]), req["window_start"], req["window_end"]
        start = start.date() if hasattr(start, "date") else start
        end = end.date() if hasattr(end, "date") else end
        if start > end:
            out.append((rid, 1, "rejected", 0, 0, len(lake)))
            continue
        src = sources.setdefault(req["source_table"], load(tables, req["source_table"]))
        day = src["ts"].map(lambda t: t.tz_convert("UTC").date())
        incoming = src[(day >= start) & (day <= end)]
        seen, rows = set(), []
        for r in incoming.to_dict("records"):
            sig = tuple((c, r[c]) for c in RAW_COLUMNS)
            if sig not in seen:
                seen.add(sig)
                rows.append(r)
        existing = [r for r in lake.values() if start <= r["ts"].tz_convert("UTC").date() <= end]

        def fp(rs):
            if not rs:
                return (None, None, 0)
            return (max(r["ts"] for r in rs), min(r["ts"] for r in rs), len(rs))

        force = bool(req["force"]) if not missing(req["force"]) else False
        if not force and fp(rows) == fp(existing):
            out.append((rid, 1, "skipped", 0, 0, len(lake)))
            continue
        action = "merged" if lake else "loaded"
        shared = Counter(map(row_key, rows))
        aside = sum(n for n in shared.values() if n > 1)
        if aside:
            out.append((rid, 1, "failed", aside, 0, len(lake)))
        rows = [r for r in rows if shared[row_key(r)] == 1]
        keys = {row_key(r): r for r in rows}
        for k, r in keys.items():
            if k in lake:
                lake[k] = {c: (r[c] if not missing(r[c]) else lake[k][c]) for c in RAW_COLUMNS}
            else:
                lake[k] = dict(r)
        months = {(r["ts"].tz_convert("UTC").year, r["ts"].tz_convert("UTC").month) for r in rows + existing}
        written = sum(1 for r in lake.values()
                      if (r["ts"].tz_convert("UTC").year, r["ts"].tz_convert("UTC").month) in months)
        out.append((rid, 2 if aside else 1, action, 0, written, len(lake)))
    return out, lake


@pytest.mark.parametrize("schedule", ["load_requests", "backfill_requests"])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_replay_matches_simulation(spark, scratch_dir, dataset, schedule):
    tables = f"{data_root()}/{dataset}"
    expected, lake_rows = simulate(tables, schedule)
    lake, requests = f"{scratch_dir}/lake", read_table(spark, tables, schedule)
    source = lambda name: read_stakings(spark, tables, name)
    if schedule == "load_requests":
        got = replay_load_requests(spark, requests, source, lake)
        expected = [(rid, action, *rows) for rid, _, action, _, *rows in expected]
    else:
        got = replay_with_recovery(spark, requests, source, lake, f"{scratch_dir}/quarantine")
        assert any(action == "failed" for _, _, action, *_ in expected)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    stored = {r["unique_hash"]: r for r in lake_scan(spark, lake).collect()}
    assert set(stored) == set(lake_rows)
    for k, want in lake_rows.items():
        have = stored[k]
        for c in ("validator_total", "validator_own", "validator_commission", "validator_staking_rewards", "pv"):
            a, b = have[c], want[c]
            assert (missing(a) and missing(b)) or a == b, (k, c, a, b)
