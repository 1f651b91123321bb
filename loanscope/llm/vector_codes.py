"""Vector compression by product codebooks.

A vector is cut into equal parts, and each part is stored as the number of the
nearest entry in the codebook of its position.  Codebooks are fitted by Lloyd's
rounds over all vectors.  From the second round on, a part whose entry stayed where
it was is compared with the entries that moved only: its stored distance is still
exact, and no other entry can have come closer.  All arithmetic is on integers, so
results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import release, staged
from loanscope.llm.vectors import integers, one_width, others, whole

ADDED = ("codes", "distances")


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and its squared distance; ties go to the lower index."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles multiply several times faster, and hold integers below 2^53 exactly.
    kind = np.float64 if 4 * int(largest) ** 2 * parts.shape[1] < 1 << 53 else np.int64
    a, b = parts.astype(kind), entries.astype(kind)
    squares = (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(best)), best].astype(np.int64)


def reassign(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray,
             codes: np.ndarray, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after an update, from those before it; ``moved`` marks changed entries."""
    codes, distances = codes.copy(), distances.copy()
    active = np.flatnonzero(moved)
    if not len(active):
        return codes, distances
    lost = moved[codes]
    if lost.any():
        codes[lost], distances[lost] = nearest(parts[lost], entries)
    kept = np.flatnonzero(~lost)
    if len(kept):
        found, away = nearest(parts[kept], entries[active])
        found = active[found]
        closer = (away < distances[kept]) | ((away == distances[kept]) & (found < codes[kept]))
        codes[kept[closer]], distances[kept[closer]] = found[closer], away[closer]
    return codes, distances


def _assigner(books: np.ndarray, moved: np.ndarray, read: Callable):
    """A column function that brings ``codes`` and ``distances`` up to date with the codebooks."""
    @F.pandas_udf("codes binary, distances array<long>")
    def assign(vectors: pd.Series, codes: pd.Series, distances: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"codes": [], "distances": []})
        parts = read(vectors).reshape(len(vectors), len(books), -1)
        codes = _indexes(codes)
        distances = np.stack(distances.to_numpy())
        found = [reassign(parts[:, p], book, moved[p], codes[:, p], distances[:, p])
                 for p, book in enumerate(books)]
        codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"codes": [c.tobytes() for c in codes],
                             "distances": list(np.stack([d for _, d in found], axis=1))})

    return assign


def _indexes(codes: pd.Series) -> np.ndarray:
    """One row of entry numbers for each code."""
    return np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1).astype(np.int64)


def _totals(batches: Iterator[pd.DataFrame], vector: str, read: Callable,
            shape: tuple[int, int, int]) -> Iterator[pd.DataFrame]:
    """Rows and component sums of the parts at each entry, one set for each task."""
    sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
    for rows in batches:
        if rows.empty:
            continue
        parts, codes = read(rows[vector]).reshape(len(rows), shape[0], -1), _indexes(rows["codes"])
        for p in range(shape[0]):
            np.add.at(sums[p], codes[:, p], parts[:, p])
            counts[p] += np.bincount(codes[:, p], minlength=shape[1])
    part, entry = np.nonzero(counts)
    if len(part):
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                            "sums": list(sums[part, entry])})


def encode(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4,
           entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks and encode every vector.

    Returns the rows with ``codes`` (one byte for each part) and ``distances`` (exact
    squared distances of the parts), and the codebooks (part, entry, component).

    Component ``x`` counts as ``floor(scale * x)``.  The codebooks start as the parts of
    the ``entries`` rows (256 at most) with the smallest keys, equal keys ordered by vector.
    Rows whose vector is null, empty or holds a null or non-finite number are left out, and
    all others stay, repeated rows too.  Extreme numbers are held at a bound that keeps sums
    within 64 bits.  Vectors of different lengths, or that cannot be cut evenly, raise an
    error.  Input columns with the names of added ones are replaced.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code is one byte: entries must be from 1 to 256")
    coded = whole(rows, vector).select(*others(rows, *ADDED))
    width = one_width(coded, vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    read = partial(integers, scale=scale, largest=math.isqrt((1 << 63) // (4 * max(width, 1))) - 1)
    first = coded.select(key, vector).orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).toPandas()
    books = np.zeros((parts, 0, width // parts), np.int64) if first.empty else \
        read(first[vector]).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    coded = coded.withColumns({"codes": F.lit(bytes(parts)), "distances": F.array(
        *[F.lit(0).cast("long")] * parts)})
    if first.empty:
        return coded, books

    kept = others(coded, *ADDED)
    moved, before = np.ones(books.shape[:2], bool), None
    for turn in range(rounds + 1):
        found = _assigner(books, moved, read)(vector, "codes", "distances")
        coded = staged(coded.select(*kept, found.alias("_found")).select(
            *kept, "_found.codes", "_found.distances"), "vector-codes")
        if before is not None:
            release(before)
        before = coded
        if turn == rounds:
            break
        totals = coded.select(vector, "codes").mapInPandas(
            partial(_totals, vector=vector, read=read, shape=books.shape),
            "part int, entry int, n long, sums array<long>").groupBy("part", "entry").agg(
            F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(books.shape[2])])
        # One row for each codebook entry, however many vectors there are.
        new = books.copy()
        for part, entry, n, *sums in totals.collect():
            new[part, entry] = [s // n for s in sums]
        moved, books = (new != books).any(axis=2), new
    return coded, books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all codebook components as decimals, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
