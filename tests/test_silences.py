"""Alerts about silent validators: worked rows in several orders, notices, stops and repeats."""

import os
import time

import pyarrow.parquet as pq
import pytest

from stakelake.streaming import jobs, stream_silent_validator_alerts
from tests.fixtures import TS100, raw_df, staker

# Era 104 is missing from the export. A null stake means that the validator was not active.
ACTIVE = {"A": [100, 101, 106, 109], "B": [102, 103, 105, 106, 107, 108, 109], "C": [101, 105], "D": []}
ERAS = [100, 101, 102, 103, 105, 106, 107, 108, 109]
SILENCES = {("A", 101, 3, 106), ("A", 106, 2, 109), ("C", 101, 2, 105), ("C", 105, 4, None)}


def validator_rows(eras, validators="ABCD"):
    return [staker(e, TS100, v, 5.0 if e in ACTIVE[v] else None, 0.1, None) for e in eras for v in validators]


def silences(spark, work):
    return {tuple(r) for r in jobs.read_silences(spark, work).collect()}


def notices(spark, work):
    rows = jobs.read_silence_notices(spark, work).orderBy("version", "validator", "last_active_era").collect()
    return [(r.notice, r.validator, r.last_active_era, r.returned_era) for r in rows]


@pytest.mark.parametrize("batches", [[ERAS], [ERAS[:5], ERAS[3:]], [[109, 100], [105, 101], ERAS[2:], ERAS]])
def test_silences_do_not_depend_on_batches(spark, scratch_dir, batches):
    for eras in batches:
        jobs.silent_validators_batch(raw_df(spark, validator_rows(eras)), scratch_dir)
    assert silences(spark, scratch_dir) == SILENCES


def test_each_change_is_told_once(spark, scratch_dir):
    told = []
    for rows in (
        validator_rows([100, 101, 102], "AB"),
        validator_rows([103], "AB"),  # A has been silent for two eras
        validator_rows([105], "AB"),
        validator_rows([105], "AB"),  # a repeat
        validator_rows([106], "AB"),
        [staker(102, TS100, "A", 5.0, 0.1, None)],  # late: A was active in 102
        [staker(103, TS100, "A", 5.0, 0.1, None)],  # and in 103, so only 105 is left
        [],
    ):
        jobs.silent_validators_batch(raw_df(spark, rows), scratch_dir)
        now = notices(spark, scratch_dir)
        told.append(now[len(told and sum(told, [])) :])
    assert told == [
        [],
        [("silent", "A", 101, None)],
        [],
        [],
        [("returned", "A", 101, 106)],
        [("withdrawn", "A", 101, None), ("silent", "A", 102, 106)],
        [("withdrawn", "A", 102, None)],
        [],
    ]


@pytest.mark.parametrize("stopped_step", ["write_version", "make_current"])
def test_a_stopped_stream_goes_on(spark, scratch_dir, monkeypatch, stopped_step):
    source, work = f"{scratch_dir}/source", f"{scratch_dir}/work"
    os.makedirs(source)
    for k, eras in enumerate([ERAS[:3], ERAS[3:6], ERAS[6:]]):
        pq.write_table(raw_df(spark, validator_rows(eras)).toArrow(), f"{source}/{k}.parquet")
        os.utime(f"{source}/{k}.parquet", (time.time() + k,) * 2)
    step, calls = getattr(jobs, stopped_step), []

    def stop_once(*args, **kwargs):
        calls.append(1)
        done = step(*args, **kwargs)
        if len(calls) == 2:
            raise RuntimeError("stopped here")
        return done

    monkeypatch.setattr(jobs, stopped_step, stop_once)
    run = lambda: stream_silent_validator_alerts(spark, source, work, f"{work}/_checkpoint", 1).awaitTermination()
    with pytest.raises(Exception, match="stopped here"):
        run()
    run()
    assert silences(spark, work) == SILENCES
    assert notices(spark, work) == [
        ("silent", "A", 101, 106),
        ("silent", "C", 101, 105),
        ("silent", "A", 106, 109),
        ("silent", "C", 105, None),
    ]


def test_no_rows(spark, scratch_dir):
    jobs.silent_validators_batch(raw_df(spark, []), scratch_dir)
    assert silences(spark, scratch_dir) == set() and notices(spark, scratch_dir) == []
