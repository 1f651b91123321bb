"""Column expressions against plain-Python definitions on generated strings."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loanscope.functions.columns import NA_TOKENS, is_missing, parse_number

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")

# Made-up field values: digits, signs, separators, letters and several kinds of space.
ALPHABET = "0123456789+-.eE ,$%abNAn\t\xa0　"
values = st.one_of(st.text(alphabet=ALPHABET, max_size=8), st.sampled_from(NA_TOKENS),
                   st.none())


def python_missing(v):
    return v is None or v in NA_TOKENS or v.strip() == ""


def python_number(v):
    if v is None or v in NA_TOKENS or not NUMBER.fullmatch(v.strip()):
        return None
    x = float(v.strip())
    return x if math.isfinite(x) else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(values, min_size=50, max_size=200))
def test_missing_and_number_parsing(spark, batch):
    df = spark.createDataFrame([(v,) for v in batch], "v string")
    rows = df.select("v", is_missing("v").alias("m"), parse_number("v").alias("n")).collect()
    for r in rows:
        assert r.m == python_missing(r.v), repr(r.v)
        want = python_number(r.v)
        assert (r.n is None and want is None) or math.isclose(r.n, want), repr(r.v)
