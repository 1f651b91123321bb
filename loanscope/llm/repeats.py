"""Finding the documents and places where long strings may repeat.

Both substring operators look for windows of a fixed width that occur more than
once in the corpus.  Each window has a key taken from its own content, the
smallest hash of the short strings inside it, so equal windows have equal keys,
and neighbouring windows mostly share theirs.  Only windows whose key occurs in
several places need a closer look.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import map_documents, release, staged

# A key with more places than this is shared by unrelated texts.
COMMON_KEY = 2_000


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, in linear time."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(blocks, width)
    from_left = np.minimum.accumulate(grid, axis=1).ravel()
    to_right = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(to_right[:n], from_left[width - 1:width - 1 + n])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of equal neighbours."""
    if len(values) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, edges), np.append(edges, len(values))


def survey(docs: DataFrame, describe: Callable[[str | None], tuple]) -> DataFrame:
    """One stored row for each document: its text's hash, length, content id, checksum and window keys.

    ``describe(text)`` gives (length, content id, checksum, keys).
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([describe(t) for t in batch["text"]],
                                 columns=["length", "content", "sha256", "keys"])
            yield pd.concat([batch[["doc_id", "text_id"]], found], axis=1)

    return staged(map_documents(
        docs.withColumn("text_id", F.xxhash64("text")), scan,
        "text_id long, length long, content long, sha256 string, keys array<long>"), "repeats-survey")


def suspects(surveyed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The first document of each content, and the repeated keys of these documents.

    Gives the survey without its keys, (content, first) and (doc_id, content,
    keys, common): the keys that occur in several places, and those of them that
    occur in very many.  The keys are most of the survey, so it is deleted as
    soon as those of the first documents are stored.
    """
    firsts = staged(surveyed.groupBy("content").agg(F.min("doc_id").alias("first")), "repeats-firsts")
    unique = staged(surveyed.join(firsts, "content").where("doc_id = first").select(
        "doc_id", "content", "keys").dropDuplicates(["content"]), "repeats-unique")
    known = staged(surveyed.drop("keys"), "repeats-known")
    release(surveyed)
    places = unique.select("doc_id", F.explode("keys").alias("key"))
    repeated = places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only the ids travel with the keys; each document's content id joins afterwards.
    found = places.join(repeated, "key").groupBy("doc_id").agg(
        F.collect_set("key").alias("keys"),
        F.collect_set(F.when(F.col("n") > COMMON_KEY, F.col("key"))).alias("common"))
    suspected = staged(unique.drop("keys").join(found, "doc_id"), "repeats-suspects")
    release(unique)
    return known, firsts, suspected


def member(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which hashes are among ``keys``, a list of signed integers from Spark."""
    return np.isin(values, np.asarray(keys, np.int64).view(np.uint64))


def after_removal(rows: DataFrame, surveyed: DataFrame, firsts: DataFrame, windows: DataFrame,
                  width: int, content_of: Callable[[str | None], int],
                  units_of: Callable[[str | None], list | bytes],
                  join: Callable[[list | bytes, np.ndarray], bytes],
                  used: list[DataFrame]) -> DataFrame:
    """What is left of each document when repeated windows go.

    ``windows`` has (content, start, n): ``n`` neighbouring windows of that
    content that occur earlier.  Later copies of a whole content go entirely.
    ``used`` are the stored tables behind ``windows``, deleted once that is written.
    Gives ``doc_id``, ``length``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept_sha256``.  Only documents with partial repeats are read again.
    """
    covered = staged(windows.groupBy("content").agg(
        F.collect_set(F.struct("start", "n")).alias("windows")), "repeats-covered")
    release(*used)
    known = surveyed.join(firsts, "content", "left").withColumn(
        "copy", F.coalesce((F.col("doc_id") > F.col("first")) & (F.col("length") >= width), F.lit(False)))
    partial = covered.select("content", F.lit(True).alias("partial"))
    whole = known.join(partial, "content", "left").where("copy or partial is null").select(
        "doc_id", "length", F.when(F.col("copy"), F.col("length")).otherwise(0).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(0).cast("long").alias("n_spans"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.col("sha256")).alias("kept_sha256"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, content, found in zip(
                    batch["doc_id"], batch["text"], batch["content"], batch["windows"]):
                if content_of(text) != content:     # another row with the same doc_id
                    continue
                units = units_of(text)
                change = np.zeros(len(units) + 1, np.int64)
                np.add.at(change, [w["start"] for w in found], 1)
                np.add.at(change, [w["start"] + w["n"] - 1 + width for w in found], -1)
                gone = np.cumsum(change)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc, len(units), int(gone.sum()), spans,
                            hashlib.sha256(join(units, ~gone)).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "length", "n_removed", "n_spans", "kept_sha256"])

    parts = known.where("not copy").join(covered, "content").select(
        F.col("doc_id").alias("id"), F.col("text_id").alias("id_of_text"), "content", "windows") \
        .dropDuplicates(["id", "id_of_text"])
    # Ids may be null or repeated; with the text's hash each row meets its own windows only.
    cuttable = rows.join(parts, F.col("doc_id").eqNullSafe(F.col("id"))
                         & (F.xxhash64("text") == F.col("id_of_text")))
    return whole.unionByName(map_documents(
        cuttable.select("doc_id", "text", "content", "windows"), cut,
        "length long, n_removed long, n_spans long, kept_sha256 string"))
