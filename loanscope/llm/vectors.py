"""Helpers for tables with a column of number arrays (embeddings)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numbers beyond this are taken as this, which leaves room for sums in 64 bits.
LARGEST = 1 << 40


def whole(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is not null or empty and has only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.size(vector) > 0).where(finite)


def one_width(rows: DataFrame, vector: str) -> int:
    """The number of components of every vector, 0 without rows; an error if they differ."""
    least, most = rows.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"vectors in {vector} have from {least} to {most} components")
    return least or 0


def integers(vectors: pd.Series, scale: int, largest: int = LARGEST) -> np.ndarray:
    """One row a vector, each component ``floor(scale * x)``, held within ``largest``."""
    scaled = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    return np.clip(scaled, -largest, largest).astype(np.int64)


def others(rows: DataFrame, *added: str) -> list[Column]:
    """The columns of ``rows``, without those that an operator is about to add."""
    names = {c.lower() for c in added}
    return [F.col(f"`{c}`") for c in rows.columns if c.lower() not in names]
