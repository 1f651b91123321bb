"""Reusable column expressions: missing values, numeric parsing, money, UTC dates, rounding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope import schemas

# Strings that the landing format treats as "no value" (the default NA tokens
# of the pandas CSV reader).  Compared exactly, without trimming.
NA_TOKENS = [
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Whitespace as Python's str.strip() sees it: the Unicode White_Space property
# plus the four ASCII information separators.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
BLANK_PATTERN = rf"^{_WS}*\z"
# A finite decimal or scientific number with optional surrounding whitespace.
NUMBER_PATTERN = rf"^{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*\z"
# Disbursement id: DISB followed by exactly 14 ASCII digits and nothing after.
DISBURSEMENT_ID_PATTERN = r"^DISB[0-9]{14}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_absent(c: str | Column) -> Column:
    """Null or an NA token: the value never arrived."""
    c = col(c)
    return c.isNull() | c.isin(NA_TOKENS)


def is_missing(c: str | Column) -> Column:
    """Null, an NA token, empty, or only whitespace."""
    c = col(c)
    return c.isNull() | c.isin(NA_TOKENS) | c.rlike(BLANK_PATTERN)


def parse_number(c: str | Column) -> Column:
    """The string as a double, or null unless it is a plain finite number.

    Surrounding whitespace and exponents are allowed; thousands separators,
    currency signs, percent signs and words such as ``inf`` are not.
    """
    c = col(c)
    core = F.regexp_extract(c, NUMBER_PATTERN, 1)
    value = F.when(c.rlike(NUMBER_PATTERN), core.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def money(c: Column) -> Column:
    """Round half-even to cents and type as money."""
    return F.bround(c, 2).cast(schemas.MONEY)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


@F.pandas_udf(T.DoubleType())
def _round_binary_half_even(x: pd.Series, digits: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(v) else round(float(v), int(d))
                      for v, d in zip(x, digits)], dtype="float64")


def round_float(x: Column, digits: int) -> Column:
    """Round a double half-even on its exact binary value, as Python's
    ``round`` does (so 1/160 gives 0.0063 at four places and 0.125 gives
    0.12 at two).  Spark's ``bround`` rounds the shortest decimal form
    instead, which differs on such values.  Meant for small, already
    aggregated results such as per-batch rates."""
    return _round_binary_half_even(x.cast("double"), F.lit(digits))
