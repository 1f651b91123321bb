"""Removing long word sequences that occur in an earlier document, by recompression.

Words are named by hashes.  In each round every name falls into one of two
halves by its own content, and a name of the first half followed by one of the
second forms a pair with a name of its own.  Equal word sequences are therefore
paired alike everywhere but at their ends, in every task, and the borders of the
resulting symbols mark the same places in all copies.  The text around shared
borders reveals repeats; the windows there are then compared over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import staged
from loanscope.llm.hashing import mix, powers, windows, word_hashes
from loanscope.llm.repeats import after_removal, least_in_windows, member, survey, suspects
from loanscope.llm.tokens import split_words

WIDTH = 13      # words in a window
CONTEXT = 6     # words around a symbol border that form its key
ROUNDS = 2      # symbols of at most 4 words, so every window holds a border with its context


def symbol_borders(names: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Start positions of the symbols after some rounds of pairing.

    A run of one repeated name never pairs with itself, so symbols stay short.
    """
    starts = np.arange(len(names))
    for r in range(rounds):
        half = (names >> np.uint64(r)) & np.uint64(1) == 1
        joined = ~half[:-1] & half[1:]
        left = np.flatnonzero(joined)
        paired = mix(names[left] * np.uint64(3) + names[left + 1])
        keep = np.append(True, ~joined)
        names = names.copy()
        names[left] = paired
        names, starts = names[keep], starts[keep]
    return starts


def window_keys(words: np.ndarray) -> np.ndarray:
    """The key of each window: the smallest hash of the words around a symbol border in it."""
    if len(words) < WIDTH:
        return words[:0]
    around = windows(words, CONTEXT)
    at_border = np.zeros(len(words) + 1, bool)
    at_border[symbol_borders(words)] = True
    middle = at_border[CONTEXT // 2:CONTEXT // 2 + len(around)]
    return least_in_windows(np.where(middle, around, np.iinfo(np.uint64).max), WIDTH - CONTEXT + 1)


def _content(words: np.ndarray) -> int:
    """One number for a whole word sequence."""
    place, _ = powers(len(words))
    return int(mix((words * place[:len(words)]).sum(keepdims=True)).view(np.int64)[0])


def _describe(text: str | None) -> tuple:
    words = word_hashes(text)
    return (len(words), _content(words),
            hashlib.sha256(" ".join(split_words(text)).encode("utf-8", "surrogatepass")).hexdigest(),
            np.unique(window_keys(words)).view(np.int64))


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Remove every word in a ``WIDTH``-word window that a smaller ``doc_id`` has too.

    Windows are judged on the input.  One row for each input row: ``doc_id``,
    ``n_words``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of the kept words
    joined by single spaces.  Null, empty and short texts lose nothing.  Rows that repeat
    a ``doc_id`` do not remove each other's words.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    surveyed, firsts, found = suspects(survey(rows, _describe))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text_, content, keys in zip(
                    batch["doc_id"], batch["text"], batch["content"], batch["keys"]):
                words = word_hashes(text_)
                if _content(words) != content:
                    continue
                at = np.flatnonzero(member(window_keys(words), keys))
                yield pd.DataFrame({"doc_id": doc, "content": content, "at": at,
                                    "window": windows(words, WIDTH)[at].view(np.int64)})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    seen = staged(rows.join(found.drop("common"), "doc_id").mapInPandas(
        hashed, f"doc_id {id_type}, content long, at long, window long"), "repeats-windows")
    earliest = seen.groupBy("window").agg(F.min("doc_id").alias("earliest"),
                                          F.max("doc_id").alias("latest")).where("earliest < latest")
    repeated = seen.join(earliest, "window").where("doc_id > earliest").select(
        "content", F.col("at").alias("start"), F.lit(1).cast("long").alias("n"))
    return after_removal(
        rows, surveyed, firsts, repeated, WIDTH, lambda t: _content(word_hashes(t)), split_words,
        lambda words, keep: " ".join(w for w, k in zip(words, keep) if k).encode(
            "utf-8", "surrogatepass"), [found, seen]).withColumnRenamed("length", "n_words")
