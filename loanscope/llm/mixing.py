"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words.  A document is taken
``target / size`` times on average: the whole part always, the fractional part
with that probability.  The cube method draws these extra copies so that each
source's word total and document count stay at their expected values: the
vector of inclusion probabilities moves in directions that leave both totals
unchanged until an entry reaches 0 or 1.

Groups of documents are balanced in parallel.  Each leaves at most two
undecided documents, with their current probabilities; those of many groups
form the next, far smaller round.  What remains in the end is a small landing
problem: the last undecided documents of a source and its shortest ones are
chosen to meet the word total.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.common import staged, words
from loanscope.llm.hashing import mix as scramble

GROUP_ROWS = 20_000
LANDING_ROWS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_repeats: int = 3) -> DataFrame:
    """Target words for each source: (source, source_size, target).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total of all sizes.  No target exceeds ``most_repeats`` times its
    source's size; what is cut off is shared out by weight among the others.
    Sources are capped in the order of ``size / weight``, so the sharing-out is
    a running total over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = per_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    ).withColumn("most", F.lit(float(most_repeats)) * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    # A source below the level is full; the first one above it fixes the level for the rest.
    shared = ranked.withColumn("level", level).withColumn(
        "open", F.col("level") * F.col("weight") < F.col("most"))
    final = F.max(F.when(F.col("open"), F.col("level"))).over(everything)
    return shared.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("open"), F.col("final") * F.col("weight")).otherwise(F.col("most")).alias("target"))


def balance(chance: np.ndarray, size: np.ndarray, draws: np.ndarray,
            land: bool = False) -> np.ndarray:
    """Move inclusion probabilities until at most two lie strictly between 0 and 1.

    The sums of ``chance`` and of ``chance * size`` keep their values.  Three
    undecided documents always leave one free direction; the walk follows it up
    or down, with odds that keep every probability's expectation, to the nearest
    face of the cube.  ``draws`` are uniform numbers, one for each row.  With
    ``land`` the last ``LANDING_ROWS`` rows, which should be small documents, stay
    out of the walk; with the undecided ones they are then chosen to meet the
    word total.
    """
    p = chance.astype(float).tolist()
    x = size.astype(float).tolist()
    u = draws.tolist()
    undecided: list[int] = []
    flight = max(0, len(p) - LANDING_ROWS) if land else len(p)
    for new in range(flight):
        if not 1e-9 < p[new] < 1 - 1e-9:
            p[new] = float(round(p[new]))
            continue
        undecided.append(new)
        if len(undecided) < 3:
            continue
        a, b, c = undecided
        # A vector orthogonal to (1, 1, 1) and to the three sizes.
        d = (x[b] - x[c], x[c] - x[a], x[a] - x[b])
        if d == (0.0, 0.0, 0.0):
            d = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / v if v > 0 else p[i] / -v for i, v in zip(undecided, d) if v)
        down = min(p[i] / v if v > 0 else (1 - p[i]) / -v for i, v in zip(undecided, d) if v)
        step = up if u[new] * (up + down) < down else -down
        for i, v in zip(undecided, d):
            p[i] += step * v
        nearest = min(undecided, key=lambda i: min(p[i], 1 - p[i]))
        p[nearest] = float(round(p[nearest]))
        for i in undecided:
            if not 1e-9 < p[i] < 1 - 1e-9:
                p[i] = float(round(p[i]))
        undecided = [i for i in undecided if 0 < p[i] < 1]
    if land:
        # Largest first: take a document if that brings the word total closer.
        rest = undecided + list(range(flight, len(p)))
        missing = sum(p[i] * x[i] for i in rest)
        for i in sorted(rest, key=lambda i: -x[i]):
            p[i] = float(missing >= x[i] / 2)
            missing -= p[i] * x[i]
    return np.clip(np.array(p), 0.0, 1.0)


def _round(rows: DataFrame, groups: int, seed: int, land: bool) -> DataFrame:
    """One parallel round: every source is split into ``groups`` balanced groups."""
    def decide(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: what stays undecided to the end is small.
        group = group.sort_values(["size", "order", "row_id"], ascending=False).reset_index(drop=True)
        draws = (scramble(group["order"].to_numpy().view(np.uint64)) >> np.uint64(11)) / float(1 << 53)
        out = balance(group["chance"].to_numpy(), group["size"].to_numpy(), draws, land)
        return group.assign(chance=out)[["source", "row_id", "size", "chance"]]

    order = F.xxhash64("row_id", F.lit(seed))
    return (rows.withColumn("order", order)
            .withColumn("group", F.pmod("order", F.lit(groups)))
            .groupBy("source", "group")
            .applyInPandas(decide, "source string, row_id string, size long, chance double"))


def _row_id(doc_id: str, source: str, text: str) -> Column:
    """Equal for rows that agree in all three columns."""
    return F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")),
                       F.xxhash64(text, source).cast("string"))


def shares(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
           weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3,
           seed: int = 0) -> DataFrame:
    """Say how many words of each document a mix with the target weights takes.

    Returns one row for each input row: ``doc_id``, ``row_id`` (equal for equal
    rows), ``size`` in words, ``source_size``, ``target`` of the source, and
    ``copies`` from 0 to ``most_repeats``.  Null and empty texts have size 0 and
    no copies.  A null source is a source of its own.  Equal rows are decided
    alike.  Reruns agree, whatever the partitioning.
    """
    sizes = staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        F.size(words(F.col(text))).cast("long").alias("size"),
        _row_id(doc_id, source, text).alias("row_id")), "mix-sizes")
    targets = staged(source_targets(sizes, weights, most_repeats), "mix-targets")
    rated = sizes.alias("d").join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.doc_id", "d.source", "d.row_id", "d.size", "t.source_size", "t.target",
        F.when(F.col("d.size") > 0, F.col("t.target") / F.col("t.source_size"))
        .otherwise(0.0).alias("rate"))
    chance = F.col("rate") - F.floor("rate")
    undecided = rated.where((chance > 1e-9) & (chance < 1 - 1e-9)).select(
        "source", "row_id", "size", chance.alias("chance")).dropDuplicates(["row_id"])
    extra = None
    land = False
    while not land:
        largest = undecided.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        groups = max(1, -(-largest // GROUP_ROWS))
        land, seed = groups == 1, seed + 1
        moved = staged(_round(undecided, groups, seed, land), "mix-round")
        taken = moved.where("chance = 1").select("row_id")
        extra = taken if extra is None else extra.unionByName(taken)
        undecided = moved.where("chance > 0 and chance < 1")
    return rated.join(extra.withColumn("extra", F.lit(1)), "row_id", "left").select(
        "doc_id", "row_id", "size", "source_size", "target",
        F.least(F.lit(most_repeats), F.floor(F.col("rate") + 1e-9).cast("int")
                + F.coalesce("extra", F.lit(0))).alias("copies"))


def mixed(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
          **settings) -> DataFrame:
    """The mix itself: each document as often as :func:`shares` says, with its own columns."""
    copies = shares(docs, text, source, doc_id, **settings).where("copies > 0").select(
        F.col("row_id").alias("_row_id"), F.col("copies").alias("_copies")).distinct()
    return (docs.withColumn("_row_id", _row_id(doc_id, source, text)).join(copies, "_row_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
