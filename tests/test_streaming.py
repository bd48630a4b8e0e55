"""Streams give the batch results for every batching, with repeats and restarts."""

import os
import time

import pyarrow.parquet as pq
import pytest

from stakelake.operators.ingest import to_lake_rows
from stakelake.operators.nominations import nomination_counts, nomination_edges
from stakelake.operators.validators import era_reward_summary, staker_rows
from stakelake.sources.lake import lake_scan
from stakelake.streaming import (
    stream_era_rewards,
    stream_nomination_edges,
    stream_stakings_to_lake,
    stream_validator_nominations,
)
from stakelake.streaming.jobs import read_edges, read_era_rewards, read_nomination_counts
from tests.compare import assert_same_spark_rows
from tests.conftest import data_root


def split_source(folder, parts=6, late_copies=True):
    """Write the small table as `parts` files in file order; later files repeat earlier rows."""
    table = pq.read_table(f"{data_root()}/sf0.001/stakings_raw.parquet")
    os.makedirs(folder)
    n = table.num_rows
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if late_copies and i > 0:
            # Exact repeats of the first rows arrive again much later.
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(0, 5)])
        paths.append(f"{folder}/part-{i:03d}.parquet")
        pq.write_table(chunk, paths[-1])
        os.utime(paths[-1], (time.time() + i, time.time() + i))
    return paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def raw(spark):
    from stakelake.sources.tables import read_stakings

    return read_stakings(spark, f"{data_root()}/sf0.001")


@pytest.mark.parametrize("per_batch", [1, 4])
def test_lake_stream_matches_batch_load(spark, scratch_dir, raw, per_batch):
    src = f"{scratch_dir}/src"
    split_source(src)
    q = stream_stakings_to_lake(spark, src, f"{scratch_dir}/lake", f"{scratch_dir}/ck", per_batch)
    q.awaitTermination()
    assert rows(lake_scan(spark, f"{scratch_dir}/lake")) == rows(to_lake_rows(raw))


def test_lake_stream_restart(spark, scratch_dir, raw):
    src = f"{scratch_dir}/src"
    paths = split_source(src)
    hidden = f"{scratch_dir}/later"
    os.makedirs(hidden)
    for p in paths[3:]:
        os.rename(p, f"{hidden}/{os.path.basename(p)}")
    stream_stakings_to_lake(spark, src, f"{scratch_dir}/lake", f"{scratch_dir}/ck", 1).awaitTermination()
    for i, p in enumerate(sorted(os.listdir(hidden))):
        os.rename(f"{hidden}/{p}", f"{src}/{p}")
        os.utime(f"{src}/{p}", (time.time() + 100 + i, time.time() + 100 + i))
    stream_stakings_to_lake(spark, src, f"{scratch_dir}/lake", f"{scratch_dir}/ck", 2).awaitTermination()
    assert rows(lake_scan(spark, f"{scratch_dir}/lake")) == rows(to_lake_rows(raw))


def test_view_streams_match_batch(spark, scratch_dir, raw):
    src = f"{scratch_dir}/src"
    split_source(src, parts=5)
    w1, w2, w3 = (f"{scratch_dir}/{n}" for n in ("rewards", "edges", "counts"))
    stream_era_rewards(spark, src, w1, f"{w1}/_ck", 1).awaitTermination()
    stream_nomination_edges(spark, src, w2, f"{w2}/_ck", 2).awaitTermination()
    stream_validator_nominations(spark, src, w3, f"{w3}/_ck", 1).awaitTermination()
    assert_same_spark_rows(read_era_rewards(spark, w1), era_reward_summary(staker_rows(raw)))
    assert rows(read_edges(spark, w2)) == rows(nomination_edges(raw))
    assert rows(read_nomination_counts(spark, w3)) == rows(nomination_counts(nomination_edges(raw)))


def test_replayed_batch_adds_nothing(spark, scratch_dir, raw):
    from stakelake.streaming.jobs import land_batch

    lake = f"{scratch_dir}/lake"
    land_batch(spark, raw, lake)
    land_batch(spark, raw, lake)
    assert lake_scan(spark, lake).count() == to_lake_rows(raw).count()
