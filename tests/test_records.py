"""Exact-copy counting, quarantine of bad rows, and snapshot quality counts."""

import datetime as dt

from stakelake.operators.quality import snapshot_quality_report
from stakelake.operators.records import dedupe_raw_records, quarantine_invalid_records
from tests.fixtures import TS100, nominator, raw_df, staker, two_eras_rows


def test_copies_sum_to_rows(spark):
    raw = raw_df(spark, two_eras_rows())
    out = dedupe_raw_records(raw)
    assert out.agg({"copies": "sum"}).first()[0] == raw.count()
    assert out.count() == raw.distinct().count()


def test_quarantine_reasons(spark):
    rows = two_eras_rows() + [
        # Made-up bad inputs: a broken JSON value (twice) and two rows sharing a key.
        nominator(100, TS100, "NBAD", "{bad"),
        nominator(100, TS100, "NBAD", "{bad"),
        dict(staker(100, TS100, "VALAA1", 1000.0, 0.1, 2.0), storage="Validators"),
    ]
    got = quarantine_invalid_records(raw_df(spark, rows)).collect()
    reasons = sorted((r["address_ss58"], r["storage"], r["reason"]) for r in got)
    # The repeated VALAA1 ErasStakers row appears with both copies.
    assert reasons == sorted([
        ("NBAD", "Nominators", "malformed_pv"),
        ("NBAD", "Nominators", "malformed_pv"),
        ("VALAA1", "Validators", "key_conflict"),
        ("VALAA1", "ErasStakers", "key_conflict"),
        ("VALAA1", "ErasStakers", "key_conflict"),
    ])
    clean = quarantine_invalid_records(raw_df(spark, two_eras_rows()))
    assert clean.count() == 0


def test_snapshot_quality_counts(spark):
    report = {r["era"]: r for r in snapshot_quality_report(raw_df(spark, two_eras_rows())).collect()}
    r = report[100]
    assert (r["row_cnt"], r["repeated_rows"], r["stakers_rows"], r["inactive_rows"],
            r["unpaid_rows"], r["nominator_rows"], r["no_target_rows"]) == (13, 2, 5, 1, 1, 6, 3)
    r = report[101]
    assert (r["row_cnt"], r["repeated_rows"], r["nominator_rows"], r["no_target_rows"]) == (4, 0, 2, 1)
    assert isinstance(r["ts"], dt.datetime)
