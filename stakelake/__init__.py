"""stakelake: staking-snapshot analytics on Spark.

Ingests proof-of-stake snapshot exports into a month-partitioned Parquet lake,
builds a per-validator, per-snapshot mart (stake, commission, rewards, three
yields and backing nominators) and derives leaderboards, histories, network
statistics and streaming views from it. Every operator is a DataFrame
function, so Catalyst plans the whole job.
"""

__all__ = ["schema"]
