"""Whitening of vectors: uncorrelated components of equal variance.

The covariance is never built from the rows.  Each task keeps the eigenvalues and
eigenvectors of the scatter it has seen and updates them for centred rows, one rank
at a time: the new eigenvalues are the roots of the secular equation, and directions
that a row does not touch are deflated.  Spectra of tasks are combined by the same
updates, in levels, so that no task receives more than a share of them.  A last pass
over the rows (Rayleigh-Ritz) measures the variances along the directions found and
removes what rounding errors have left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.vectors import integers, one_width, others, whole

_EPS = np.finfo(np.float64).eps
_SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"
ADDED = ("deviation", "whitened")


def add_row(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) after adding ``row`` times its transpose."""
    z = row @ vectors
    size = np.sqrt(z @ z)
    least = 8 * _EPS * (values[-1] + size * size)
    if size * size <= least:
        return values, vectors
    vectors = vectors.copy()
    # Deflation: among directions of equal variance one can be turned to take the whole row.
    edges = np.flatnonzero(np.diff(values, prepend=-np.inf, append=np.inf) > least)
    for start, end in zip(edges[:-1], edges[1:]):
        length = np.sqrt(z[start:end] @ z[start:end])
        if end - start > 1 and length > 0:
            mirror = z[start:end].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            turned = vectors[:, start:end] @ mirror
            vectors[:, start:end] -= np.outer(turned, mirror) * (2 / (mirror @ mirror))
            z[start:end - 1], z[end - 1] = 0, -np.copysign(length, z[end - 1])
    active = np.flatnonzero(np.abs(z) * size > least)
    if not len(active):
        return values, vectors
    poles = values[active]
    roots, away = _secular(poles, z[active] ** 2)
    # Weights for which the roots are exact keep the new eigenvectors orthogonal.
    k = len(active)
    between = np.where(np.arange(k)[:, None] < np.arange(k), poles[:, None] - poles,
                       np.append(poles[1:], 0)[:, None] - poles)
    between[-1] = 1
    weights = np.sqrt(np.abs(np.prod(away / between, axis=0))) * np.sign(z[active])
    turn = (weights / away).T
    vectors[:, active] = vectors[:, active] @ (turn / np.sqrt((turn * turn).sum(axis=0)))
    values = values.copy()
    values[active] = roots
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _secular(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each pole, and roots minus poles.

    All roots are bisected together, each as its distance from the nearer pole.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    below = poles - poles[:, None]
    left = (1 + (weights / (below - gaps[:, None] / 2)).sum(axis=1)) >= 0
    left[-1] = True
    origin = np.where(left, poles, np.append(poles[1:], 0))
    offset = poles - origin[:, None]
    low = np.where(left, 0, -gaps / 2)
    high = np.where(left, np.where(np.arange(len(poles)) < len(poles) - 1, gaps / 2, gaps), 0)
    for _ in range(60):
        middle = (low + high) / 2
        above = 1 + (weights / (offset - middle[:, None])).sum(axis=1) >= 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    middle = (low + high) / 2
    return origin + middle, middle[:, None] - offset


@dataclass
class Spectrum:
    """Count, exact component sums, and the eigenvalues and -vectors of the scatter of some rows."""
    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` vectors with these sums and, around their own mean, the scatter of ``rows``."""
        if self.n:
            gap = centred(sums[None], n, self.sums, self.n)[0]
            rows = np.vstack([rows, gap * np.sqrt(self.n * n / (self.n + n))])
        for row in rows:
            self.values, self.vectors = add_row(self.values, self.vectors, row)
        self.n, self.sums = self.n + n, self.sums + sums

    def record(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "sums": [self.sums],
                             "values": [self.values], "vectors": [self.vectors.ravel()]})


def centred(x: np.ndarray, count: int, sums: np.ndarray, n: int) -> np.ndarray:
    """``x / count - sums / n``, with the whole parts subtracted exactly."""
    return (x // count - sums // n) + ((x % count) / count - (sums % n) / n)


def spectrum(rows: DataFrame, vector: str, width: int, scale: int, offset: int) -> Spectrum:
    """The spectrum of all rows."""
    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Spectrum.empty(width)
        part = 0
        for batch in batches:
            if batch.empty:
                continue
            part = int(batch["part"].iloc[0])
            x = integers(batch[vector], scale) + offset
            sums = x.sum(axis=0)
            # A triangle of at most ``width`` rows has the same scatter as the whole batch.
            seen.add(len(x), sums, np.linalg.qr(centred(x, 1, sums, len(x)), mode="r"))
        if seen.n:
            yield seen.record(part)

    def combine(group: pd.DataFrame) -> pd.DataFrame:
        seen = Spectrum.empty(width)
        for r in group.sort_values("n", kind="stable").itertuples():
            seen.add(int(r.n), r.sums, r.vectors.reshape(width, width).T * np.sqrt(r.values)[:, None])
        return seen.record(int(group["part"].iloc[0]))

    found = rows.select(F.spark_partition_id().cast("long").alias("part"), vector).mapInPandas(
        gather, _SPECTRUM)
    for groups in (4096, 64, 1):
        found = found.groupBy((F.col("part") % groups).alias("_group")).applyInPandas(combine, _SPECTRUM)
    last = found.first()
    return Spectrum.empty(width) if last is None else Spectrum(
        last["n"], np.array(last["sums"], np.int64), np.array(last["values"]),
        np.array(last["vectors"]).reshape(width, width))


@dataclass
class Whitening:
    """Principal directions by falling variance, for vectors centred at ``sums / n``.

    ``explained`` is each one's share of the whole variance.  ``identity_error`` is the
    largest difference between the covariance of the whitened vectors and the identity,
    over components that have any variance; None if there are none.
    """
    scale: int
    offset: int
    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def centre(self, vectors: pd.Series) -> np.ndarray:
        return centred(integers(vectors, self.scale) + self.offset, 1, self.sums, self.n)

    def factors(self) -> np.ndarray:
        """Directions divided by their deviation; zero for components without variance."""
        deviation = np.sqrt(self.variances)
        return np.divide(self.directions, deviation, out=np.zeros_like(self.directions), where=deviation > 0)

    def deviations(self, vectors: pd.Series) -> list[int | None]:
        """For each vector the sum of (n x - sums)^2, exact; None where it exceeds 64 bits."""
        x = integers(vectors, self.scale) + self.offset
        near = x - self.sums // self.n
        if (int(np.abs(near).max(initial=0)) + 1) ** 2 * self.n ** 2 * x.shape[1] >= 1 << 63:
            near = near.astype(object)
        far = near * self.n - self.sums % self.n
        return [int(d) if d < 1 << 63 else None for d in (far * far).sum(axis=1)]


def scatter(rows: DataFrame, vector: str, model: Whitening, factors: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times ``factors``, summed over all tasks."""
    k = factors.shape[1]

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k, k))
        for batch in batches:
            if len(batch):
                y = model.centre(batch[vector]) @ factors
                total += y.T @ y
        yield pd.DataFrame({"line": np.arange(k), "products": list(total)})

    lines = rows.select(vector).mapInPandas(products, "line int, products array<double>").groupBy(
        "line").agg(*[F.sum(F.col("products")[i]) for i in range(k)]).collect()
    out = np.zeros((k, k))
    for line, *values in lines:
        out[line] = values
    return out / model.n


def learn(rows: DataFrame, vector: str = "embedding", components: int = 32, scale: int = 64,
          offset: int = 0) -> Whitening | None:
    """The first ``components`` principal directions of all vectors; None without vectors.

    Component ``x`` counts as ``floor(scale * x) + offset``.  Rows whose vector is null, empty
    or holds a null or non-finite number are left out; repeated rows count each time.  Vectors
    of different lengths raise an error.
    """
    rows = whole(rows, vector)
    width = one_width(rows, vector)
    if not width:
        return None
    found = spectrum(rows, vector, width, scale, offset)
    model = Whitening(scale, offset, found.n, found.sums, found.values / found.n, found.vectors,
                      np.zeros(width))
    # One small matrix, whatever the number of rows: width by width.
    variances, turn = np.linalg.eigh(scatter(rows, vector, model, found.vectors))
    variances = np.where(variances > 8 * width * _EPS * max(variances[-1], 0), variances, 0)[::-1]
    total = variances.sum()
    model.variances = variances[:components]
    model.directions = (found.vectors @ turn)[:, ::-1][:, :components]
    model.explained = model.variances / total if total > 0 else model.variances
    used = model.variances > 0
    if used.any():
        covariance = scatter(rows, vector, model, model.factors()[:, used])
        model.identity_error = float(np.abs(covariance - np.eye(used.sum())).max())
    return model


def whiten(rows: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` (one number for each component) and ``deviation``, the exact squared
    distance from the mean times the squared number of vectors (null beyond 64 bits).

    Rows that :func:`learn` leaves out are left out here.  Components without any variance
    are null.  Input columns with the names of added ones are replaced.
    """
    kept = others(rows, *ADDED)
    if model is None:
        return rows.where("false").select(*kept, F.lit(None).cast("long").alias("deviation"),
                                          F.lit(None).cast("array<double>").alias("whitened"))
    factors, flat = model.factors(), model.variances == 0

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        if vectors.empty:
            return pd.DataFrame({"deviation": [], "whitened": []})
        values = model.centre(vectors) @ factors
        listed = list(values)
        if flat.any():
            listed = [[None if no else v for v, no in zip(row, flat)] for row in values.tolist()]
        return pd.DataFrame({"deviation": pd.array(model.deviations(vectors), "Int64"), "whitened": listed})

    return whole(rows, vector).select(*kept, project(vector).alias("_found")).select(
        *kept, "_found.deviation", "_found.whitened")
