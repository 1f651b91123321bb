"""Packing documents into sequences that all have the same mix of sources.

Each source is a queue of tokens.  For every token placed, each source earns its
share of it; the source with the largest unserved credit goes next, and what a
window leaves unserved is carried into the following ones.  Over one window the
tokens of a source are put side by side.

A source's credit after any number of windows has a closed form, so every task
can cut its own documents: only running totals pass between partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.common import map_documents, staged
from loanscope.llm.tokens import CACHE_WORDS, default_tokenizer, read_vocabulary, split_words, word_ids

SEQUENCE = 2048
END_ID = 1
PART = 1 << 19  # characters of the texts whose ids are handed on together


class Schedule:
    """How many tokens of each source lie in the first ``k`` windows.

    Targets are the sources' shares of all tokens: the only ones that can hold
    from the first window to the last when every token is packed once.  Token
    ``i`` of a source with ``n`` tokens is due at time (i + 1/2) / n, and tokens
    are served in order of their due times.
    """

    def __init__(self, totals: np.ndarray, width: int = SEQUENCE):
        self.totals = totals.astype(np.int64)
        self.width = width
        self.tokens = int(self.totals.sum())
        self.windows = -(-self.tokens // width)

    def served(self, windows: np.ndarray) -> np.ndarray:
        """Tokens of each source (columns) in the first ``windows`` (rows) windows."""
        want = np.minimum(windows.astype(np.int64) * self.width, self.tokens)
        low, high = np.zeros(len(want)), np.ones(len(want))

        def due(t: np.ndarray) -> np.ndarray:
            return np.floor(t[:, None] * self.totals + 0.5).astype(np.int64)

        for _ in range(64):
            middle = (low + high) / 2
            enough = due(middle).sum(axis=1) >= want
            high, low = np.where(enough, middle, high), np.where(enough, low, middle)
        before, after = due(low), due(high)
        # Tokens due at the same moment go by source order.
        before[want == 0] = after[want == 0] = 0
        more = np.cumsum(after - before, axis=1)
        missing = (want - before.sum(axis=1))[:, None]
        return before + np.clip(missing - (more - (after - before)), 0, after - before)

    def cut(self, source: int, start: int, end: int) -> pd.DataFrame:
        """Cut tokens [start, end) of a source's queue at window borders.

        Gives window, first queue position, length and offset in the window.
        """
        rate = self.tokens / self.totals[source] / self.width
        reach = 2 + len(self.totals) // self.width
        first = max(0, int(start * rate) - reach)
        last = min(self.windows, int(end * rate) + reach + 1)
        served = self.served(np.arange(first, last + 1))
        own = served[:, source]
        begin, stop = np.maximum(own[:-1], start), np.minimum(own[1:], end)
        ahead = np.diff(served[:, :source].sum(axis=1), axis=0)
        return pd.DataFrame({
            "window": np.arange(first, last), "begin": begin, "length": stop - begin,
            "offset": ahead + begin - own[:-1]})[stop > begin]


def tokenised(docs: DataFrame, tokenizer: str, text: str, source: str, doc_id: str,
              end_id: int, kept_words: int = CACHE_WORDS) -> DataFrame:
    """Token ids of each document with its place among its task's tokens of that source."""
    content = read_vocabulary(tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, end = word_ids(content, kept_words), np.array([end_id], "<u4").tobytes()
        task, placed = TaskContext.get().partitionId(), {}
        for batch in batches:
            part = np.cumsum([len(t or "") for t in batch["text"]], dtype=np.int64) // PART
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            # Handed on in small parts, few ids are in memory at once.
            for first, last in pairwise(borders):
                rows = batch.iloc[first:last]
                ids = [b"".join([*cache.values_of(split_words(t)), end]) for t in rows["text"]]
                starts = []
                for name, i in zip(rows["source"], ids):
                    starts.append(placed.get(name, 0))
                    placed[name] = starts[-1] + len(i) // 4
                yield pd.DataFrame({"doc_id": rows["doc_id"], "source": rows["source"], "task": task,
                                    "start": starts, "n": [len(i) // 4 for i in ids], "ids": ids})

    # A null source is a queue of its own, told apart from an empty name by the prefix.
    queue = F.when(F.col(source).isNull(), "null").otherwise(F.concat(F.lit("="), F.col(source)))
    return map_documents(
        docs.select(F.col(doc_id).alias("doc_id"), queue.alias("source"), F.col(text).alias("text")),
        encode, "source string, task long, start long, n long, ids binary")


def pack(docs: DataFrame, tokenizer: str | None = None, text: str = "text",
         source: str = "source", doc_id: str = "doc_id", width: int = SEQUENCE,
         end_id: int = END_ID, kept_words: int = CACHE_WORDS) -> DataFrame:
    """Pack every token of every document into sequences of ``width`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Documents end with ``end_id``, so a null or
    empty text gives one token.  Only the last sequence can be shorter than
    ``width``.  Repeated rows are packed as often as they occur.  The driver
    holds one row for each source.  A Python worker keeps the ids of up to
    ``kept_words`` words for its next texts: fewer take less memory and more time.
    """
    tokens = staged(tokenised(docs, tokenizer or default_tokenizer(), text, source, doc_id, end_id,
                              kept_words), "packing-tokens")
    per_task = tokens.groupBy("source", "task").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Stored, its size is known: a small table goes to the tokens, which then stay where they are.
    carried = staged(per_task.select("source", "task", "n", F.coalesce(
        F.sum("n").over(earlier), F.lit(0)).alias("before")), "packing-offsets")
    totals = {r["source"]: r["n"] for r in carried.groupBy("source").agg(
        F.sum("n").alias("n")).orderBy("source").collect()}
    names = list(totals)
    schedule = Schedule(np.array(list(totals.values()), np.int64), width)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Neighbours in a queue share windows, so each run of them is cut at once.
            batch = batch.sort_values(["source", "start"], kind="stable", ignore_index=True)
            ends = batch["start"] + batch["n"]
            run = ((batch["source"] != batch["source"].shift()) | (batch["start"] != ends.shift())).cumsum()
            for _, rows in batch.groupby(run, sort=False):
                start = rows["start"].to_numpy()
                stop = start + rows["n"].to_numpy()
                cut = schedule.cut(names.index(rows["source"].iloc[0]), int(start[0]), int(stop[-1]))
                edges = cut["begin"].to_numpy()
                begin = np.union1d(edges, start)
                end = np.append(begin[1:], stop[-1])
                doc = np.searchsorted(start, begin, "right") - 1
                window = np.searchsorted(edges, begin, "right") - 1
                inside = begin - start[doc]
                ids = rows["ids"].tolist()
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy()[doc], "start": inside, "length": end - begin,
                    "ids": [ids[d][4 * a:4 * b] for d, a, b in zip(doc, inside, inside + end - begin)],
                    "doc_tokens": rows["n"].to_numpy()[doc],
                    "sequence_id": cut["window"].to_numpy()[window],
                    "offset": cut["offset"].to_numpy()[window] + begin - edges[window]})

    return map_documents(
        tokens.join(carried.drop("n"), ["source", "task"]).select(
            "doc_id", "source", (F.col("start") + F.col("before")).alias("start"), "n", "ids"),
        pieces, "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

