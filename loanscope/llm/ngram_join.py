"""Jaccard self-join of documents on word shingles, by signature trees.

Documents with equal shingle sets form one class.  Classes meet in the roots of
many trees: a root gathers the classes that agree in a few minimum hashes, and
the number of roots is set so that a link at the threshold has no root in common
with a chance below one in 10^9.

In each root, classes are first compared with its smallest one, which settles
most groups of copies without forming their pairs.  Where a root still holds
several components, its tree is traversed: nodes carry the OR of their members'
token bitmaps and their range of sizes, and a pair of nodes is dropped when the
largest overlap it allows is too small.  What is left is compared by short
shingle hashes, so that hardly any pair leaves a root without being a link.  The
most promising pairs of each component are sent first, and compared exactly on
the whole shingle sets.  Roots that
held back pairs are traversed again with the components joined since, and with
room for more pairs, until none is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import map_documents, release, staged
from loanscope.llm.hashing import mix, windows, word_hashes

BITMAP_BITS = 10        # leading bits of a short hash that choose its place in the bitmap
SLICE_ROWS = 500        # documents whose shingles are in memory together
KEY_HASHES = 4          # minimum hashes that a root's members share
LEAF_ROWS = 512         # rows of a root that one task compares with as many others
NODE_ROWS = 16          # members of a tree node
FIRST_PAIRS = 4         # pairs that a component may send from a leaf pair at first


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a short text is one shingle, an empty one none."""
    words = word_hashes(text, lower=True)
    if len(words) == 0:
        return words
    return np.unique(windows(words, min(width, len(words))) + np.uint64(min(width, len(words))))


def _sliced(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, list, np.ndarray]]:
    """A few rows at a time with their shingle sets and the ids of these sets."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            rows = batch.iloc[at:at + SLICE_ROWS]
            sets = [shingle_set(t, width) for t in rows["text"]]
            ids = [int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0]) for s in sets]
            yield rows, sets, np.array(ids, np.uint64).view(np.int64)


def _signatures(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Size, class and root keys of each document."""
    roots = math.ceil(math.log(1e-9) / math.log(1 - threshold ** KEY_HASHES))
    factors = mix(np.arange(1, roots * KEY_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, sets, ids in _sliced(batches, width):
            n = np.array([len(s) for s in sets])
            full = np.flatnonzero(n)
            keys = np.zeros((len(sets), roots), np.uint64)
            if len(full):
                joined = np.concatenate([sets[i] for i in full])
                first = np.concatenate([[0], np.cumsum(n[full])[:-1]])
                for k, factor in enumerate(factors):
                    least = np.minimum.reduceat((joined ^ (factor >> np.uint64(7))) * factor, first)
                    keys[full, k // KEY_HASHES] = mix(keys[full, k // KEY_HASHES] + least)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy(), "n": n, "set_id": ids,
                "keys": list((keys + np.arange(roots, dtype=np.uint64)).view(np.int64))})

    return map_documents(docs, sign, "n long, set_id long, keys array<long>")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (a, b) pairs: (a, b) with b the smallest member, a any other.

    Alternates two steps: each vertex links its larger neighbours to its smallest
    one, then its smaller neighbours and itself.  It is done when every vertex
    has one link, to a vertex that has none.
    """
    stars = staged(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "components")
    while True:
        links = stars.select("a", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
            stars.select("b", F.lit(0), F.lit(1)))
        if links.groupBy("a").agg(F.sum("out").alias("out"), F.sum("into").alias("into")) \
                .where("out > 1 or (out > 0 and into > 0)").isEmpty():
            return stars
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.join(large.groupBy("a").agg(F.min("b").alias("m")), "a")
        stars = staged(small.select("b", "m").where("b <> m").union(small.select("a", "m"))
                       .toDF("a", "b").distinct(), "components")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar enough."""
    a, b = (sets.select(F.col("set_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _possible(percent: int, n_a, n_b, common):
    """Whether ``common`` shared tokens can make sets of these sizes similar enough."""
    return (100 + percent) * common >= percent * (n_a + n_b)


class _Tree:
    """Rows of a root as leaves below nodes of ``NODE_ROWS``, ordered by size."""

    def __init__(self, rows: pd.DataFrame):
        short = [np.frombuffer(t, "<u2") for t in rows["tokens"]]
        order = np.lexsort([rows["set_id"], [len(t) for t in short]])
        self.tokens = [short[i] for i in order]
        self.set_id, self.component = (rows[c].to_numpy()[order] for c in ("set_id", "component"))
        self.n = np.array([len(t) for t in self.tokens])
        bitmap = np.zeros((len(order), 1 << BITMAP_BITS), bool)
        for row, tokens in enumerate(self.tokens):
            bitmap[row, tokens >> (16 - BITMAP_BITS)] = True
        self.bits = np.packbits(bitmap, axis=1).view(np.uint64)
        self.extra = self.n - np.bitwise_count(self.bits).sum(axis=1).astype(np.int64)
        self.at = np.arange(0, len(order), NODE_ROWS)
        self.any, self.low, self.high, self.more = (
            np.bitwise_or.reduceat(self.bits, self.at), np.minimum.reduceat(self.n, self.at),
            np.maximum.reduceat(self.n, self.at), np.maximum.reduceat(self.extra, self.at))


def traverse(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> Iterator[pd.DataFrame]:
    """Pairs of rows, in different components, whose short hashes allow a link.

    Rows have ``set_id``, ``component`` and ``tokens``, 16 bits of each shingle's
    hash.  Bitmaps drop most pairs: at most popcount(a AND b) tokens plus those
    that share a bit can be common.  For the others, the tokens of one that occur
    in the other are counted, which are never fewer than the common ones.  Gives,
    node by node, ``a``, ``b``, their components and ``likeness``, which grows with
    the largest similarity possible.
    """
    same = left is right
    x = _Tree(left)
    y = x if same else _Tree(right)
    seen = np.zeros(1 << 16, bool)
    for i, start in enumerate(x.at):
        common = np.bitwise_count(x.any[i] & y.any).sum(axis=1) + np.minimum(x.more[i], y.more)
        common = np.minimum(common, np.minimum(x.high[i], y.high))
        near = np.flatnonzero(_possible(percent, x.low[i], y.low, common))
        partners = (y.at[near, None] + np.arange(NODE_ROWS)).ravel()
        partners = partners[partners < len(y.n)]
        found = []
        for row in range(start, min(start + NODE_ROWS, len(x.n))):
            others = partners[y.component[partners] != x.component[row]]
            if same:
                others = others[others > row]
            shared = np.bitwise_count(x.bits[row] & y.bits[others]).sum(axis=1) + np.minimum(
                x.extra[row], y.extra[others])
            others = others[_possible(percent, x.n[row], y.n[others], np.minimum(
                shared, np.minimum(x.n[row], y.n[others])))]
            if len(others) == 0:
                continue
            seen[x.tokens[row]] = True
            begin = np.cumsum(y.n[others]) - y.n[others]
            shared = np.add.reduceat(seen[np.concatenate([y.tokens[k] for k in others])], begin, dtype=np.int64)
            seen[x.tokens[row]] = False
            open_ = _possible(percent, x.n[row], y.n[others], np.minimum(shared, x.n[row]))
            others, shared = others[open_], shared[open_]
            found.append(pd.DataFrame({
                "a": np.maximum(x.set_id[row], y.set_id[others]), "b": np.minimum(x.set_id[row], y.set_id[others]),
                "component_a": x.component[row], "component_b": y.component[others],
                "likeness": shared / (x.n[row] + y.n[others])}))
        if found:
            yield pd.concat(found, ignore_index=True)


def promising(pairs: pd.DataFrame, most: int) -> pd.DataFrame:
    """The pairs that are among the ``most`` likeliest of one of their components."""
    pairs = pairs.sort_values(["likeness", "a", "b"], ascending=False)
    return pairs[(pairs.groupby("component_a").cumcount() < most)
                 | (pairs.groupby("component_b").cumcount() < most)]


def _tree_pairs(members: DataFrame, sets: DataFrame, percent: int, most: int) -> DataFrame:
    """Candidate pairs of all roots whose members (key, set_id, component) differ.

    Texts that are much alike share many roots; of roots with the same members one is traversed.
    A leaf pair with more than :func:`promising` lets through adds a row without
    ``a`` and ``b``, which says that its ``key`` needs another traversal.
    """
    sizes = members.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"),
        F.max("component").alias("high"), F.bit_xor("set_id").alias("same"),
        F.bit_xor(F.xxhash64("set_id")).alias("members")).where("low <> high") \
        .groupBy("rows", "low", "high", "same", "members").agg(F.min("key").alias("key"))
    leaves = F.ceil(F.col("rows") / LEAF_ROWS).cast("int")
    # Only members of open roots take their tokens along.
    dealt = members.join(sizes.select("key", leaves.alias("leaves")), "key").withColumn(
        "leaf", F.pmod(F.hash("set_id"), F.col("leaves"))).join(sets.select("set_id", "tokens"), "set_id")
    # Each leaf goes to every pair it is part of; (i, i) is the leaf with itself.
    other = F.explode(F.sequence(F.lit(0), F.col("leaves") - 1))
    placed = dealt.withColumn("other", other).select(
        "key", F.least("leaf", "other").alias("i"), F.greatest("leaf", "other").alias("j"),
        "leaf", "set_id", "tokens", "component")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        left = group[group["leaf"] == group["i"].iloc[0]]
        right = left if group["i"].iloc[0] == group["j"].iloc[0] else group[group["leaf"] == group["j"].iloc[0]]
        if left.empty or right.empty:
            return pd.DataFrame({"key": [], "a": [], "b": []}, dtype="Int64")
        best, found = None, 0
        for pairs in traverse(left, right, percent):
            found += len(pairs)
            best = promising(pd.concat([best, pairs]), most)
        if not found:
            return pd.DataFrame({"key": [], "a": [], "b": []}, dtype="Int64")
        sent = best[["a", "b"]].astype("Int64")
        if len(sent) < found:
            sent = pd.concat([sent, pd.DataFrame({"a": [pd.NA], "b": [pd.NA]}, dtype="Int64")])
        return sent.assign(key=group["key"].iloc[0])[["key", "a", "b"]]

    return placed.groupBy("key", "i", "j").applyInPandas(compare, "key long, a long, b long")


def _tree_links(members: DataFrame, sets: DataFrame, settled: DataFrame, percent: int) -> DataFrame:
    """Join the components ``settled`` further by the links that the trees reveal."""
    most = FIRST_PAIRS
    while True:
        apart = members.join(
            settled.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left") \
            .withColumn("component", F.coalesce("root", "set_id")).drop("root")
        found = staged(_tree_pairs(apart, sets, percent, most), "join-pairs")
        pairs = found.where("a is not null").select("a", "b").distinct()
        settled = components(settled.unionByName(_verified(pairs, sets, percent)))
        again = found.where("a is null").select("key").distinct()
        if again.isEmpty():
            return settled
        members, most = members.join(again, "key", "left_semi"), most * 8


def link(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
         doc_id: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` that links lead to.  Words are
    lower-cased in A-Z only.  A text of fewer than ``width`` words is one
    shingle; null, empty and blank texts have none and are linked with nothing.
    Rows that repeat a ``doc_id`` are kept, each with its own text.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    signed = staged(_signatures(rows, width, percent / 100), "join-signatures")
    classes = signed.where("n > 0").dropDuplicates(["set_id"])
    rooted = classes.select("set_id", F.explode("keys").alias("key"))
    pivots = rooted.groupBy("key").agg(F.min("set_id").alias("pivot"), F.max("set_id").alias("last")) \
        .where("pivot < last").drop("last")
    members = staged(rooted.join(pivots, "key"), "join-members")

    wanted = signed.join(members.select("set_id").distinct(), "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("wanted")).select("wanted").distinct()

    def sets_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, sets, ids in _sliced(batches, width):
            yield pd.DataFrame({
                "set_id": ids, "shingles": [s.view(np.int64) for s in sets],
                "tokens": [(s >> np.uint64(48)).astype("<u2").tobytes() for s in sets]})

    # A class whose ids are all null is found among the rows without an id.
    sets = staged(rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").mapInPandas(
        sets_of, "set_id long, shingles array<long>, tokens binary").dropDuplicates(["set_id"]), "join-sets")

    near = members.where("set_id <> pivot").select(
        F.col("set_id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = staged(_verified(near, sets, percent), "join-links")
    # The pivots have been compared with all others of their roots.
    others = members.where("set_id <> pivot").select("key", "set_id")
    final = _tree_links(others, sets, components(links), percent)

    rooted_rows = signed.select("doc_id", "n", "set_id").join(
        final.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left").select(
        "doc_id", "n", F.coalesce("root", "set_id").alias("root"))
    smallest = rooted_rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted_rows.join(smallest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def first_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each linked group, the one with the smallest ``doc_id``; null ids come last.

    Documents without words are kept.  Of equal rows, with one id and text, one remains.
    """
    keyed = docs.withColumn("_row", F.xxhash64(doc_id, text))
    groups = link(keyed, doc_id="_row", text=text, **settings).select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.col("_row").alias("row"))
    kept = keyed.select("_row", doc_id).join(groups, "_row").groupBy("component_id").agg(
        F.min(order)["row"].alias("_row"))
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
