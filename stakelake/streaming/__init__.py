"""Structured Streaming ingest: exactly-once landing of snapshot rows and views kept current.

All jobs read the snapshot source as a file stream and process each
micro-batch with `foreachBatch`. There is no watermark: a row may arrive
arbitrarily late and is never dropped. Exact repeats are recognised against
the stored tables themselves (restricted to the batch's months), not against
an ever-growing in-memory state store, so the dedupe state is the lake and
scales with it. Every batch step is idempotent, so a batch that is run again
after a stop (the checkpoint re-delivers it) neither loses nor repeats rows.
"""

from stakelake.streaming.jobs import (
    read_stream,
    stream_era_rewards,
    stream_nomination_edges,
    stream_silent_validator_alerts,
    stream_stakings_to_lake,
    stream_validator_nominations,
)

__all__ = [
    "read_stream",
    "stream_era_rewards",
    "stream_nomination_edges",
    "stream_silent_validator_alerts",
    "stream_stakings_to_lake",
    "stream_validator_nominations",
]
