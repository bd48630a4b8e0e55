"""Connected components of large graphs, and of the per-snapshot nomination graph.

Components are found by contraction. In each round every node points to its smallest neighbour,
if that is smaller than itself, and the graph is redrawn between the nodes pointed to. A part
whose nodes have all met leaves the graph, so later rounds only carry what is unfinished, and the
work ends when no edge is left, however long the longest chain was. Each round's tables are
written to the shared checkpoint folder and read back, which cuts the lineage and lets a restarted
executor read them instead of repeating earlier rounds. A hub is a skewed join key, which adaptive
execution splits; no component is ever collected in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelake.runtime import fresh_dir

SNAPSHOT = ["era", "ts"]


def _saver(spark: SparkSession, name: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a table under a new shared folder and returns it read back."""
    work = fresh_dir(spark, name)

    def saved(df: DataFrame, part: str) -> DataFrame:
        df.write.parquet(f"{work}/{part}")
        return spark.read.schema(df.schema).parquet(f"{work}/{part}")

    return saved


def connected_components(links: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Per node that `links` (columns a and b) joins to another: the smallest node of its component.

    `within` names columns that keep graphs apart. Returns them with `node` and `component`.
    Links with a NULL end or from a node to itself join nothing.
    """
    keys = within or []
    saved = _saver(links.sparkSession, "components")

    def between(df: DataFrame) -> DataFrame:
        return df.where(F.col("a") != F.col("b")).select(
            *keys, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()

    edges = saved(between(links), "edges-0")
    labels, rounds = None, 0
    while not edges.isEmpty():
        rounds += 1
        ends = edges.unionByName(edges.select(*keys, F.col("b").alias("a"), F.col("a").alias("b")))
        near = saved(
            ends.groupBy(*keys, F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
                *keys, "node", F.least("node", "low").alias("up")
            ),
            f"near-{rounds}",
        )
        # Follow the pointer of the node pointed to as well: chains halve faster.
        over = near.select(*keys, F.col("node").alias("up"), F.col("up").alias("top"))
        step = saved(near.join(over, [*keys, "up"]).select(*keys, "node", "top"), f"step-{rounds}")
        ends_of = lambda end: step.select(*keys, F.col("node").alias(end), F.col("top").alias(f"top_{end}"))
        edges = saved(
            between(
                edges.join(ends_of("a"), [*keys, "a"]).join(ends_of("b"), [*keys, "b"]).select(
                    *keys, F.col("top_a").alias("a"), F.col("top_b").alias("b")
                )
            ),
            f"edges-{rounds}",
        )
        if labels is None:
            labels = step.withColumnRenamed("top", "component")
        else:
            moved = step.select(*keys, F.col("node").alias("component"), "top")
            labels = saved(
                labels.join(moved, [*keys, "component"], "left").select(
                    *keys, "node", F.coalesce("top", "component").alias("component")
                ),
                f"labels-{rounds}",
            )
    if labels is None:
        return edges.select(*keys, F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.select(*keys, "node", "component")


def nomination_components(edges: DataFrame) -> DataFrame:
    """Per (node, era, ts): the smallest id of its connected component and the component's size.

    Nodes are the nominators of all edges (a nominator whose list is empty
    is a node alone) and the non-NULL targets. A nominator joins all its
    targets to the first of them. Most nominators share such pairs, so what
    is left to connect is about one link per nominator.
    """
    saved = _saver(edges.sparkSession, "nominations")
    choices = saved(edges.groupBy(*SNAPSHOT, "nominator").agg(F.collect_set("target").alias("targets")), "choices")
    first = F.array_min("targets")
    pairs = saved(choices.select(*SNAPSHOT, first.alias("a"), F.explode("targets").alias("b")).distinct(), "pairs")
    found = connected_components(
        pairs.unionByName(choices.select(*SNAPSHOT, F.col("nominator").alias("a"), first.alias("b"))), SNAPSHOT
    )
    nodes = (
        pairs.select(*SNAPSHOT, F.col("b").alias("node"))
        .unionByName(choices.select(*SNAPSHOT, F.col("nominator").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = nodes.join(found, [*SNAPSHOT, "node"], "left").select(
        *SNAPSHOT, "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labels.groupBy(*SNAPSHOT, "component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, [*SNAPSHOT, "component"]).select(
        "node", *SNAPSHOT, "component", "component_size"
    )


def _pack_links(links: pd.DataFrame) -> pd.DataFrame:
    """One row for a block of nominators: the targets they name, and their links as places among these."""
    who, _ = pd.factorize(links["nominator"])
    place, targets = pd.factorize(links["target"])
    who, place = np.divmod(np.unique(who * len(targets) + place), len(targets))
    chosen = np.bincount(who)
    packed = {
        "nominators": len(chosen), "targets": list(targets), "links": np.bincount(place).tolist(),
        "chosen": zlib.compress(chosen.astype("int32").tobytes(), 1),
        "places": zlib.compress(place.astype("int32").tobytes(), 1),
    }
    return pd.DataFrame([{**{c: links[c].iloc[0] for c in ("era", "at", "block")}, **packed}])


def validator_nomination_rank(edges: DataFrame, damping: float = 0.85, precision: float = 1e-4,
                              block_links: int = 200_000) -> DataFrame:
    """Per target and snapshot: its links and its standing in that snapshot's nomination graph.

    Nominators and targets are nodes that share their score equally among their links, plus an equal base
    for all; the scores of a snapshot sum to 1. Only the targets' scores are carried from round to round: a
    round sends them to the nominators and back. As what comes back shrinks by a known factor at least,
    Chebyshev steps reach the solution in about a third of the rounds of plain repetition. The rounds end when
    no score changes by more than `precision` of itself.

    The links are packed once, in blocks of about `block_links` with all links of a nominator together. A
    round then moves a few bytes per link, and each block gives one sum per target.
    """
    spark = edges.sparkSession
    saved = _saver(spark, "rank")
    key = ["era", "at"]  # the exact moment as a number, which no time zone changes
    named = edges.where("target IS NOT NULL AND era IS NOT NULL AND ts IS NOT NULL AND nominator IS NOT NULL")
    links = saved(named.select("era", F.unix_micros("ts").alias("at"), "nominator", "target"), "links")
    sizes = links.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block_links).alias("blocks"))  # a row per snapshot
    in_blocks = links.join(F.broadcast(sizes), key).select(
        *key, F.pmod(F.xxhash64("nominator"), "blocks").alias("block"), "nominator", "target"
    )
    blocks = saved(
        in_blocks.groupBy(*key, "block").applyInPandas(
            _pack_links,
            "era long, at long, block long, nominators long, targets array<string>, links array<long>, "
            "chosen binary, places binary",
        ),
        "blocks",
    )
    each = blocks.select(*key, "block", F.posexplode(F.arrays_zip("targets", "links")).alias("place", "t"))
    each = each.select(*key, "block", "place", F.col("t.targets").alias("target"), F.col("t.links").alias("links"))
    targets = each.groupBy(*key, "target").agg(F.sum("links").alias("links"))
    nodes = targets.select(*key, F.lit(1).alias("n")).unionByName(blocks.select(*key, F.col("nominators").alias("n")))
    base = nodes.groupBy(*key).agg(((1 - damping) / F.sum("n")).alias("base"))  # a row per snapshot
    scores = saved(
        targets.join(base, key).select("*", F.col("base").alias("score"), F.col("base").alias("before")), "scores-0"
    )

    def give_back(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
        """What the targets of a block get back from its nominators after they got their shares."""
        chosen, places = (np.frombuffer(zlib.decompress(block[c].iloc[0]), "int32") for c in ("chosen", "places"))
        share = np.zeros(len(sent))
        share[sent["place"]] = sent["share"]
        got = np.add.reduceat(share[places], np.cumsum(chosen) - chosen)
        part = (sent["base"].iloc[0] + damping * got) / chosen
        back = np.bincount(places, np.repeat(part, chosen), len(share))
        return sent[[*key, "target"]].assign(back=back[sent["place"]])

    def passed_on(scores: DataFrame) -> DataFrame:
        """What each target gets back from all its nominators."""
        share = scores.select(*key, "target", "base", (F.col("score") / F.col("links")).alias("share"))
        sent = each.drop("links").join(share, [*key, "target"])
        packed = blocks.select(*(F.col(c).alias(c) for c in (*key, "block", "chosen", "places")))
        given = packed.groupBy(*key, "block").cogroup(
            sent.groupBy(*key, "block")
        ).applyInPandas(give_back, "era long, at long, target string, back double")
        return given.groupBy(*key, "target").agg(F.sum("back").alias("back"))

    most = damping**2  # of a difference that a round leaves
    spread, step, rounds, change = most / (2 - most), 1.0, 0, 1.0
    while change > precision:
        rounds += 1
        if rounds > 1:
            step = 1 / (1 - spread**2 * (step / 4 if rounds > 2 else 1 / 2))
        target = F.col("base") + damping * F.col("back")
        ahead = 2 / (2 - most) * (target - F.col("score")) + F.col("score") - F.col("before")
        scores = saved(
            scores.join(passed_on(scores), [*key, "target"]).select(
                *key, "target", "links", "base", (F.col("before") + step * ahead).alias("score"), F.col("score").alias("before")
            ),
            f"scores-{rounds}",
        )
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
    return scores.select(
        F.col("target").alias("validator"), "era", F.timestamp_micros("at").alias("ts"),
        F.col("links").alias("nominators"), "score",
    )
