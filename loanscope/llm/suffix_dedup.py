"""Removing long byte strings that occur earlier, with suffix arrays.

Windows that may repeat are dealt by their keys into shards of bounded size, so
equal windows always meet in one shard.  Each shard's suffix array is built by
induced sorting, and neighbours in it with a common prefix of a whole window are
occurrences of the same string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import staged
from loanscope.llm.hashing import mix, prefix_hash, span_hash
from loanscope.llm.repeats import after_removal, least_in_windows, member, runs, survey, suspects

WIDTH = 100             # bytes in a window
GRAM = 32               # bytes hashed for its key
SHARD_BYTES = 1 << 20


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _keys(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short strings, and the key of each window: the smallest in it."""
    if len(data) < WIDTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(prefix_hash(data), at, at + GRAM)
    return grams, least_in_windows(grams, WIDTH - GRAM + 1)


def _content(text: str | None) -> int:
    return int.from_bytes(hashlib.blake2b(_bytes(text), digest_size=8).digest(), "little", signed=True)


def _describe(text: str | None) -> tuple:
    data = _bytes(text)
    grams, keys = _keys(np.frombuffer(data, np.uint8))
    # Every place of a string that is some window's key: the largest key around it is its own.
    edge = np.zeros(WIDTH - GRAM, np.uint64)
    largest = ~least_in_windows(~np.concatenate([edge, keys, edge]), WIDTH - GRAM + 1)
    chosen, times = np.unique(grams[grams == largest] if len(keys) else keys, return_counts=True)
    # Twice is enough to show that a key occurs again in this text.
    return (len(data), _content(text), hashlib.sha256(data).hexdigest(),
            np.concatenate([chosen, chosen[times > 1]]).view(np.int64))


# Suffix arrays ------------------------------------------------------------------------------

def _rising(s: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one (type S); the last one is not."""
    n = len(s)
    change = np.append(np.flatnonzero(s[:-1] != s[1:]), n - 1)
    ahead = change[np.searchsorted(change, np.arange(n))]
    return np.where(ahead < n - 1, s[ahead] < s[np.minimum(ahead + 1, n - 1)], False)


def _induce(s: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost rising ones (``seeds``).

    One pass up the first bytes places the falling suffixes, each after the one
    that follows it in the text; one pass down places the rising ones.  Suffixes
    with the same first byte are handled together.
    """
    def hand_on(found: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        before = found[found > 0] - 1
        before = before[rising[before] == kind]
        if len(before):
            first = s[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            for a, b in zip(*runs(first)):
                buckets[first[a]].append(before[a:b])

    def drain(bucket: list[np.ndarray], kind: bool, buckets: list[list[np.ndarray]]) -> np.ndarray:
        k = 0
        while k < len(bucket):      # the bucket may grow meanwhile
            hand_on(bucket[k], kind, buckets)
            k += 1
        return np.concatenate(bucket) if bucket else seeds[:0]

    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    upward: list[list[np.ndarray]] = [[] for _ in range(256)]
    by_byte = seeds[np.argsort(s[seeds], kind="stable")]
    borders = np.searchsorted(s[by_byte], np.arange(257))
    falling[s[-1]].append(np.array([len(s) - 1]))
    placed = []
    for c in range(256):
        placed.append(drain(falling[c], False, falling))
        hand_on(by_byte[borders[c]:borders[c + 1]], False, falling)
    parts = []
    for c in range(255, -1, -1):
        parts.append(drain(upward[c], True, upward)[::-1])
        hand_on(placed[c][::-1], True, upward)
        parts.append(placed[c])
    return np.concatenate(parts[::-1])


def suffix_array(s: np.ndarray, depth: int = WIDTH) -> np.ndarray:
    """Suffixes of a byte array, sorted by their first ``depth`` bytes at least."""
    if len(s) < 2:
        return np.arange(len(s))
    rising = _rising(s)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) > 1:
        # Order the substrings between seeds, name them by rank, and double the
        # named length until all differ or the depth is reached.
        order = _induce(s, rising, seeds)
        is_seed = np.zeros(len(s), bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        end = np.append(seeds[1:] + 1, len(s))
        names = span_hash(prefix_hash(s), seeds, end)
        ranked = np.searchsorted(seeds, order)
        rank = np.zeros(len(seeds), np.int64)
        rank[ranked[1:]] = np.cumsum(names[ranked[1:]] != names[ranked[:-1]])
        reach = 1
        while rank.max() < len(seeds) - 1 and reach * 2 < depth:
            later = np.append(rank[reach:] + 1, np.zeros(min(reach, len(rank)), np.int64))[:len(rank)]
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            reach *= 2
        seeds = seeds[np.argsort(rank, kind="stable")]
    return _induce(s, rising, seeds)


def common_prefixes(s: np.ndarray, suffixes: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Which suffixes share ``width`` bytes with their predecessor in the array."""
    words = np.zeros(len(s), np.uint64)
    for k in range(8):
        words[:len(s) - k] |= s[k:].astype(np.uint64) << np.uint64(8 * k)
    same = np.zeros(len(suffixes), bool)
    left = np.arange(1, len(suffixes))
    for at in [*range(0, width - 8, 8), width - 8]:
        left = left[words[suffixes[left] + at] == words[suffixes[left - 1] + at]]
    same[left] = True
    return same


def earlier_windows(shard: pd.DataFrame) -> pd.DataFrame:
    """Windows of a shard that occur earlier in it, as (content, start, n) runs.

    Rows are segments of documents: ``doc_id``, ``content``, ``start``, ``data``.
    """
    shard = shard.sort_values(["doc_id", "content", "start"], ignore_index=True)
    s = np.frombuffer(b"".join(shard["data"]), np.uint8)
    size = shard["data"].map(len).to_numpy()
    first = np.cumsum(size) - size
    segment = np.repeat(np.arange(len(shard)), size)
    inside = np.arange(len(s)) - first[segment]
    document = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[1]
    place = (document[segment] << 36) + shard["start"].to_numpy()[segment] + inside
    suffixes = suffix_array(s)
    suffixes = suffixes[inside[suffixes] + WIDTH <= size[segment[suffixes]]]
    group = np.flatnonzero(~common_prefixes(s, suffixes))
    earliest = np.repeat(np.minimum.reduceat(place[suffixes], group),
                         np.diff(np.append(group, len(suffixes))))
    late = np.sort(suffixes[place[suffixes] > earliest])
    begin, end = runs(late - np.arange(len(late)) + (segment[late] << 36))
    at = late[begin]
    return pd.DataFrame({"content": shard["content"].to_numpy()[segment[at]],
                         "start": shard["start"].to_numpy()[segment[at]] + inside[at],
                         "n": end - begin})


# The operator -------------------------------------------------------------------------------

def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of suspect windows with the same key, with the bytes they cover."""
    names = ["doc_id", "content", "key", "same", "twice", "start", "data"]
    for batch in batches:
        out = []
        for doc, text, content, keys, common in zip(*(batch[c] for c in (
                "doc_id", "text", "content", "keys", "common"))):
            if _content(text) != content:   # another row with the same doc_id
                continue
            data = _bytes(text)
            grams, least = _keys(np.frombuffer(data, np.uint8))
            own = least
            suspect = member(least, keys)
            if len(common):
                # Unrelated texts share this key: tell them apart by further choices.
                finer = least
                for k in (1, 2, 3):
                    finer = mix(finer + least_in_windows(mix(grams + np.uint64(k)), WIDTH - GRAM + 1))
                own = np.where(member(least, common), finer, least)
            for a, b in zip(*runs(np.where(suspect, own, np.uint64(0)))):
                if suspect[a]:
                    piece = data[a:b - 1 + WIDTH]
                    same = hashlib.blake2b(piece, digest_size=8).digest()
                    out.append((doc, content, int(own[a].view(np.int64)),
                                int.from_bytes(same, "little", signed=True),
                                bool((grams[a:b + WIDTH - GRAM] == least[a]).sum() > 1), a, piece))
        yield pd.DataFrame(out, columns=names)


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove every byte in a ``WIDTH``-byte string that also starts earlier.

    Earlier means in a smaller ``doc_id``, or before in the same document.
    Strings are judged on the input and never cross documents.  One row for each
    input row: ``doc_id``, ``length`` in bytes, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept_sha256``.  Null, empty and short texts lose
    nothing.  Equal rows with one ``doc_id`` do not remove each other.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    surveyed, firsts, found = suspects(survey(rows, _describe))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    pieces = staged(rows.join(found, "doc_id").mapInPandas(
        _segments, f"doc_id {id_type}, content long, key long, same long, twice boolean, start long, data binary"),
        "suffix-segments")

    # Equal segments need no sorting: all but the first are repeats as a whole.
    # The bytes stay behind until it is known which are needed.
    here = F.struct("doc_id", "start")
    places = pieces.select("doc_id", "content", "key", "same", "twice", "start",
                           (F.length("data") - WIDTH + 1).cast("long").alias("n"))
    compared = places.join(places.groupBy("same").agg(F.min(here).alias("leader")), "same")
    copied = compared.where(here != F.col("leader")).select("content", "start", "n")
    several = places.groupBy("key").agg(
        F.min("same").alias("low"), F.max("same").alias("high"),
        F.max("twice").alias("twice")).where("low <> high or twice").select("key")
    needed = compared.where(here == F.col("leader")).join(several, "key").select("content", "start")
    open_ = staged(pieces.join(needed, ["content", "start"], "left_semi").select(
        "doc_id", "content", "key", "start", "data"), "suffix-open")
    total = open_.agg(F.sum(F.length("data"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    sorted_ = open_.groupBy(F.pmod("key", F.lit(shards)).alias("shard")).applyInPandas(
        lambda shard: earlier_windows(shard), "content long, start long, n long")
    return after_removal(
        rows, surveyed, firsts, copied.unionByName(sorted_), WIDTH, _content, _bytes,
        lambda data, keep: np.frombuffer(data, np.uint8)[keep].tobytes(), [found, pieces, open_])
