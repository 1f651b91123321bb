"""Drift of the scorecard's inputs: do new loans still resemble the loan book?

Per arrival month and model input, the distance between two whole distributions:
for numbers the largest difference between their cumulative shares, for text half
the sum of the differences between the shares of all values.  Both are 0 for equal
distributions and 1 for ones without a value in common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.ordering import cumulative_sums

NUMBERS = ["disbursement_amount", "interest_rate", "term_months", "monthly_payment"]
TEXTS = ["source_system", "region"]


def _values(loans: DataFrame, keys: list[str]) -> DataFrame:
    """How often each input has each value: keys, ``feature``, ``number``, ``text``, ``n``."""
    payment = F.try_divide(F.col("disbursement_amount").cast("double"), F.col("term_months").cast("double"))
    rows = loans.withColumn("monthly_payment", payment)
    no_number, no_text = F.lit(None).cast("double").alias("number"), F.lit(None).cast("string").alias("text")
    inputs = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), no_text) for c in NUMBERS],
        *[F.struct(F.lit(c).alias("feature"), no_number, F.col(c).alias("text")) for c in TEXTS])
    return rows.select(*keys, F.inline(inputs)).where(
        F.col("number").isNotNull() | F.col("feature").isin(TEXTS)).groupBy(
        *keys, "feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def input_drift(incoming: DataFrame, book: DataFrame) -> DataFrame:
    """Distance from the loan book for each ``month`` of ``incoming`` and model input.

    Both have the loan columns with their declared types.  Numbers that are null are
    left out; in text inputs null is a value.  ``incoming_rows`` and ``book_rows`` count
    the rows used, and the distance is null if either is 0.
    """
    new, old = _values(incoming, ["month"]), _values(book, [])
    totals = new.groupBy("month", "feature").agg(F.sum("n").alias("incoming_rows"))
    book_totals = old.groupBy("feature").agg(F.sum("n").alias("book_rows"))

    # Between two values of a month its cumulative share stands still, so the largest
    # difference lies at one of its values or just before it.
    numbers = new.where(F.col("feature").isin(NUMBERS)).select("month", "feature", "number", "n")
    wanted = numbers.select("feature", "number", F.lit(0).cast("long").alias("n")).distinct()
    book_below = cumulative_sums(
        old.where(F.col("feature").isin(NUMBERS)).select("feature", "number", "n").unionByName(wanted)
        .groupBy("feature", "number").agg(F.sum("n").alias("book_n")), ["number"], ["book_n"], within=["feature"])
    below = cumulative_sums(numbers, ["number"], ["n"], within=["month", "feature"])

    def gap(before_new, before_old):
        return F.abs((F.col("cum_n") - before_new) / F.col("incoming_rows")
                     - (F.col("cum_book_n") - before_old) / F.col("book_rows"))

    steps = below.join(book_below, ["feature", "number"]).join(totals, ["month", "feature"]).join(
        book_totals, "feature")
    distances = steps.groupBy("month", "feature").agg(F.max(F.greatest(
        gap(F.lit(0), F.lit(0)), gap(F.col("n"), F.col("book_n")))).alias("distance"))

    # Values that a month lacks add their whole share of the book.
    texts = new.where(F.col("feature").isin(TEXTS)).select("month", "feature", "text", "n").join(
        totals, ["month", "feature"]).join(book_totals, "feature")
    book_texts = old.where(F.col("feature").isin(TEXTS)).select(
        F.col("feature").alias("_feature"), F.col("text").alias("_text"), F.col("n").alias("_n"))
    share = F.coalesce("_n", F.lit(0)) / F.col("book_rows")
    distances = distances.unionByName(texts.join(
        book_texts, (F.col("feature") == F.col("_feature")) & F.col("text").eqNullSafe(F.col("_text")), "left")
        .groupBy("month", "feature").agg(
        ((1 + F.sum(F.abs(F.col("n") / F.col("incoming_rows") - share) - share)) / 2).alias("distance")))

    every = incoming.select("month").distinct().select(
        "month", F.explode(F.array(*map(F.lit, NUMBERS + TEXTS))).alias("feature"))
    zero = F.lit(0).cast("long")
    return every.join(totals, ["month", "feature"], "left").join(book_totals, "feature", "left").join(
        distances, ["month", "feature"], "left").select(
        "month", "feature", F.coalesce("incoming_rows", zero).alias("incoming_rows"),
        F.coalesce("book_rows", zero).alias("book_rows"),
        # Rounding errors must not leave the range.
        F.when(F.col("distance").isNotNull(), F.least(F.greatest("distance", F.lit(0.0)), F.lit(1.0)))
        .alias("distance"))
