"""Language identification by rank-order profiles.

A profile lists a language's most frequent character n-grams in order.  A
document is compared by the out-of-place distance: for each of its own most
frequent n-grams, how far its rank is from the rank in the profile.  The
language with the smallest distance wins.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.llm.common import staged

PROFILE_SIZE = 400
UNDECIDED = "und"
PIECE = 1 << 20  # characters counted at once
_SPACE = 32
_NOT_LETTER = re.compile(r"[\W\d_]")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def _clean(text: str) -> np.ndarray:
    """Code points of the lower-cased letters, with a space around each word."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, _SPACE).astype(np.int64)
    return points[np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))]


def ngram_codes(points: np.ndarray) -> np.ndarray:
    """The 1-, 2- and 3-grams of cleaned text as integers, words padded with spaces.

    Code points take 21 bits each, so a code names its n-gram exactly.
    """
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    middle = triples[points[1:-1] != _SPACE]
    return np.concatenate([points[points != _SPACE], pairs[pairs != _SPACE << 21 | _SPACE], middle])


def _counts(texts: Iterable[str], piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """How often each n-gram occurs in texts taken together.

    Texts are counted about ``piece`` characters at a time, cut between words, so the
    memory needed follows the number of different n-grams and not the length of the texts.
    """
    grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    size = 0

    def add() -> None:
        nonlocal grams, n
        found, times = np.unique(ngram_codes(np.concatenate(waiting)), return_counts=True)
        grams, at = np.unique(np.concatenate([grams, found]), return_inverse=True)
        # Sums of doubles are exact here: counts stay far below 2^53.
        n = np.bincount(at, np.concatenate([n, times])).astype(np.int64)

    for text in texts:
        for part in _pieces(text, piece):
            waiting.append(_clean(part))
            size += len(part)
            if size >= piece:
                add()
                waiting, size = [], 0
    if waiting:
        add()
    return grams, n


def _pieces(text: str, piece: int) -> Iterator[str]:
    """The text in parts of about ``piece`` characters that end before a non-letter."""
    start = 0
    while len(text) - start > piece:
        cut = _NOT_LETTER.search(text, start + piece)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
             size: int = PROFILE_SIZE) -> DataFrame:
    """Learn (lang, gram, rank) from all labelled documents.

    N-grams are counted per input batch inside the tasks and summed by Spark;
    only the ``size`` most frequent of each language are kept, ties by code.
    Rows with a null label or text add nothing.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, texts in batch.groupby("lang")["text"]:
                grams, n = _counts(texts)
                yield pd.DataFrame({"lang": label, "gram": grams, "n": n})

    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")) \
        .where("lang is not null and text is not null")
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (labelled.mapInPandas(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank"))


class Profiles:
    """Rank table of all learned languages: one row for each n-gram, one column a language."""

    def __init__(self, learned: pd.DataFrame, size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(learned["lang"].unique())
        self.grams = np.unique(learned["gram"].to_numpy(np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        rows = np.searchsorted(self.grams, learned["gram"].to_numpy(np.int64))
        self.ranks[rows, np.searchsorted(self.langs, learned["lang"])] = learned["rank"]

    def best(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for equal profiles, 0 for nothing in common."""
        if not text or not self.langs:
            return UNDECIDED, 0.0
        grams, n = _counts([text])
        if not (grams < 1 << 21).any():
            return UNDECIDED, 0.0
        if len(grams) > self.size:
            # Only n-grams as frequent as the last one kept can rank.
            floor = np.partition(n, -self.size)[-self.size]
            grams, n = grams[n >= floor], n[n >= floor]
        top = grams[np.lexsort((grams, -n))][:self.size]
        at = np.searchsorted(self.grams, top)
        known = at < len(self.grams)
        known[known] = self.grams[at[known]] == top[known]
        ranks = self.ranks[np.where(known, at, len(self.grams))]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = away.sum(axis=0)
        nearest = int(distance.argmin())
        return self.langs[nearest], 1.0 - float(distance[nearest]) / (self.size * len(top))


def identify(docs: DataFrame, learned: DataFrame, text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document.

    ``learned`` comes from :func:`profiles`: at most ``size`` rows a language,
    which is what each task receives.  Null texts and texts without a letter are
    ``und`` with score 0, as is every text when nothing was learned.  Distance
    ties go to the first language in code-point order.  Input columns named
    ``lang_pred`` or ``score`` are replaced; all others pass through.
    """
    model = Profiles(learned.toPandas(), size)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.best(t) for t in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.select(*kept, predict(F.col(text)).alias("_found")).select(
        *kept, "_found.lang_pred", "_found.score")


def learn(docs: DataFrame, text: str = "text", lang: str = "lang",
          size: int = PROFILE_SIZE) -> DataFrame:
    """:func:`profiles`, stored so that every later use reads the same table."""
    return staged(profiles(docs, text, lang, size), "language-profiles")
