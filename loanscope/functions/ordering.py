"""Running totals and row numbers without funnelling data into one task.

A window over all rows, or over one very large group, moves its rows into a
single task.  Here rows are range-partitioned on the ordering key and
checkpointed, each task adds up its own rows, and what earlier partitions
contribute (one small row per partition) is added to them.  Only the summed
columns pass through Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.session import checkpoint_root


def _running(keys: np.ndarray, values: np.ndarray, key: int | None, carried) -> np.ndarray:
    """Totals that start anew with each run of equal keys; ``key`` has ``carried`` already."""
    totals = np.cumsum(values)
    starts = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
    before = np.append(0, totals)[starts].astype(totals.dtype)
    if keys[0] == key:
        before[0] -= carried
    return totals - np.repeat(before, np.diff(np.append(starts, len(keys))))


def _summable(df: DataFrame, name: str) -> tuple[Column, str, T.DataType, Column]:
    """The column as numbers that add up exactly, their type, the total's type, and the total."""
    dtype, total = df.schema[name].dataType, F.col(f"_totals.`{name}`")
    if isinstance(dtype, T.DecimalType):
        # Whole units of the last decimal place; totals may have 18 digits.
        result = T.DecimalType(38, dtype.scale)
        units = (F.col(name).cast(result) * (10 ** dtype.scale)).cast("long")
        return units, "bigint", result, total.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, T.IntegralType):
        return F.col(name).cast("long"), "bigint", T.LongType(), total
    return F.col(name).cast("double"), "double", T.DoubleType(), total


def cumulative_sums(df: DataFrame, order: list[Column | str], sums: list[str],
                    partitions: int | None = None, inclusive: bool = True,
                    within: list[str] | None = None) -> DataFrame:
    """Add ``cum_<c>`` for each column ``c`` of ``sums``: the running total of
    ``c`` over all rows in ``order`` (which must be a total order).

    With ``inclusive`` the current row is counted.  Totals start anew for each
    combination of the columns ``within``; a combination may have any number of
    rows.  Nulls count as 0.  Only one range shuffle is needed.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    within = within or []
    # Range bounds come from sampling the input, and the input's row order
    # after a shuffle is not fixed, so two evaluations could split the rows
    # differently.  The ranged rows are checkpointed once (to the shared
    # checkpoint folder) and both passes read that copy.
    ranged = (
        df.repartitionByRange(n, *within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    key = (F.xxhash64(*within) if within else F.lit(0).cast("long")).alias("_key")
    numbers = [_summable(df, c) for c in sums]
    values = [F.coalesce(units, F.lit(0).cast(kind)).alias(c) for c, (units, kind, _, _) in zip(sums, numbers)]
    fields = ", ".join(f"`{c}` {kind}" for c, (_, kind, _, _) in zip(sums, numbers))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """First and last key of a partition, and the totals of the last one in it."""
        first = last = None
        totals: dict = dict.fromkeys(sums, 0)
        for rows in batches:
            if rows.empty:
                continue
            keys = rows["_key"].to_numpy()
            totals = {c: _running(keys, rows[c].to_numpy(), last, totals[c])[-1] for c in sums}
            first, last, part = keys[0] if first is None else first, keys[-1], rows["_part"].iloc[0]
        if first is not None:
            yield pd.DataFrame({"part": [part], "first": [first], "last": [last],
                                **{c: [total] for c, total in totals.items()}})

    found = ranged.select("_part", key, *values).mapInPandas(
        ends, f"part int, first long, last long, {fields}").collect()
    # What earlier partitions hold of the group that each partition begins with.
    carried: dict[int, tuple] = {}
    open_key, held = None, dict.fromkeys(sums, 0)
    for row in sorted(found, key=lambda r: r["part"]):
        carried[row["part"]] = open_key, held
        onward = held if open_key == row["first"] == row["last"] else dict.fromkeys(sums, 0)
        open_key, held = row["last"], {c: row[c] + onward[c] for c in sums}

    @F.pandas_udf(f"struct<{', '.join(f'`{c}`: {kind}' for c, (_, kind, _, _) in zip(sums, numbers))}>")
    def running(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        last, totals = None, None
        for part, keys, *columns in batches:
            out = {}
            if len(keys):
                if totals is None:
                    last, totals = carried[int(part.iloc[0])]
                keys = keys.to_numpy()
                out = {c: _running(keys, v.to_numpy(), last, totals[c]) for c, v in zip(sums, columns)}
                last, totals = keys[-1], {c: total[-1] for c, total in out.items()}
                if not inclusive:
                    out = {c: out[c] - v.to_numpy() for c, v in zip(sums, columns)}
            yield pd.DataFrame(out, columns=sums)

    # Not deterministic, as the result depends on the rows before: nothing may be filtered first.
    totals = running.asNondeterministic()("_part", key, *values)
    return ranged.select(*df.columns, totals.alias("_totals")).select(
        *df.columns, *[total.cast(result).alias(f"cum_{c}") for c, (_, _, result, total) in zip(sums, numbers)])


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based global row number in ``order`` (a total order)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = cumulative_sums(ones, order, ["_one"], partitions)
    return out.withColumnRenamed("cum__one", name).drop("_one")
