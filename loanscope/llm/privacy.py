"""Personal data: direct identifiers, and terms that give them away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Sanitising them is not enough when other words nearly always appear
beside one of them, such as its owner's name.  The corpus shows which: the
pointwise mutual information between a term and a protected value says how much
of the value's own information the term reveals.  Terms that reveal more than a
threshold share are sanitised too, wherever they occur.

Everything is built from DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import let, staged, words

_LOCAL = "[A-Za-z0-9._%+-]"
_DOMAIN = "[A-Za-z0-9-]++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

# Kind, pattern, and a test that a match must pass.  Where it changes nothing,
# patterns start at the edge of a run and never step back into it, so that long
# runs of such characters cost linear time.
KINDS = {
    "email": (rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_DOMAIN}(?:\.{_DOMAIN})++", lambda v: F.lit(True)),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", lambda v: let(
        F.regexp_replace(v, "[^0-9]", ""),
        lambda d: F.length(d).between(13, 19) & F.call_function("luhn_check", d))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]",
              lambda v: F.length(F.regexp_replace(v, "[^0-9]", "")).between(9, 15)),
}

_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def running_sums(numbers: Column, block: int = 256) -> Column:
    """Running totals of an array of at least one integer.

    An array that grows by one entry is copied each time, so totals are built for
    blocks of entries, and then for the blocks.
    """
    def within(part: Column, start: Column) -> Column:
        return F.aggregate(
            part, F.struct(start.alias("sum"), F.array().cast("array<int>").alias("all")),
            lambda a, x: F.struct((a["sum"] + x).alias("sum"), F.array_append(a["all"], a["sum"] + x).alias("all")),
            lambda a: a["all"])

    zero = F.lit(0)
    blocks = let(numbers, lambda n: F.transform(
        F.sequence(zero, F.floor((F.size(n) - 1) / block).cast("int")),
        lambda b: F.slice(n, b * block + 1, block)))
    return let(blocks, lambda parts: let(
        within(F.transform(parts, lambda p: F.aggregate(p, zero, lambda a, x: a + x)), zero),
        lambda totals: F.flatten(F.transform(parts, lambda p, i: within(
            p, F.coalesce(F.get(totals, i - 1), zero))))))


def _locate(text: Column, kind: str, pattern: Column, test) -> Column:
    """Spans of one kind, with code-point offsets, from the matches and the gaps between them."""
    def place(found: Column) -> Column:
        # There is one gap more than matches, behind the last one.
        steps = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                           lambda v, gap: F.length(gap) + F.length(v))
        located = let(running_sums(steps), lambda ends: F.transform(found, lambda v, i: F.struct(
            F.lit(kind).alias("kind"), (ends[i] - F.length(v)).alias("start"), ends[i].alias("end"),
            v.alias("value"))))
        return F.when(F.size(found) == 0, F.array().cast(_SPANS)).otherwise(
            F.filter(located, lambda s: test(s["value"])))

    return let(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def identifiers(text: Column) -> Column:
    """Direct identifiers of a text: an array of (kind, start, end, value) by kind, then start.

    Offsets count code points, ends are exclusive.  Within a kind, matches are
    leftmost and do not overlap.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_locate(text, kind, F.lit(pattern), test)
                      for kind, (pattern, test) in KINDS.items()])


def revealing_terms(found: DataFrame, reach: int = 5, min_texts: int = 5,
                    threshold: float = 0.8, min_share: float = 0.5) -> DataFrame:
    """Terms of the corpus that reveal protected values: one column ``term``.

    ``found`` has ``text`` and ``spans`` (see :func:`identifiers`).  Terms are
    words of at least three letters.  Those within ``reach`` words of a value
    count as co-occurring with it.  A term is revealing when its mutual
    information with a value is at least ``threshold`` of the value's own
    information, log(texts / texts with the value), and it stands beside the value
    in at least ``min_share`` of the texts that hold the term, however large the
    corpus is.  Equal texts count once, and fewer than ``min_texts`` different
    texts are no evidence.

    Most values are rare, so the same is asked of all values together, of whatever
    kind: a name beside another address or number in each text is found too.
    Where more than half of the texts hold some value, that says nothing.
    """
    values = found.where(F.size("spans") > 0).select(
        F.xxhash64("text").alias("text_id"), "text", F.explode("spans").alias("s"))
    near = 40 * reach
    beside = F.concat_ws(
        " ",
        F.slice(F.reverse(words(F.substring(
            "text", F.greatest(F.lit(1), F.col("s.start") + 1 - near),
            F.least(F.col("s.start"), F.lit(near))))), 1, reach),
        F.slice(words(F.substring("text", F.col("s.end") + 1, F.lit(near))), 1, reach))
    # A value without words beside it has one row, with a null term.
    pairs = staged(values.select(
        "text_id", F.xxhash64("s.value").alias("value"),
        F.explode_outer(F.regexp_extract_all(beside, F.lit(r"\p{L}{3,}"), F.lit(0))).alias("term"))
        .distinct(), "privacy-pairs")
    texts = found.agg(F.approx_count_distinct(F.xxhash64("text"))).first()[0]
    with_any = pairs.select("text_id").distinct().count()
    terms = pairs.where("term is not null")
    per_value = pairs.groupBy("value").agg(F.countDistinct("text_id").alias("n_value"))
    together = terms.groupBy("value", "term").agg(F.count(F.lit(1)).alias("n_both")) \
        .where(F.col("n_both") >= min_texts).join(per_value, "value").select("term", "n_both", "n_value")
    if 2 * with_any <= texts:
        together = together.unionByName(
            terms.select("text_id", "term").distinct().groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= min_texts)
            .withColumn("n_value", F.lit(with_any).cast("long")))
    together = staged(together, "privacy-candidates")
    if together.isEmpty():
        return together.select("term")

    def with_counts(candidates: DataFrame, count: Callable[[str], Column]) -> DataFrame:
        """Add the texts that hold each term; the planner broadcasts the terms if they are few."""
        return candidates.join(
            found.select(F.xxhash64("text").alias("text_id"), F.explode(F.array_distinct(
                F.regexp_extract_all("text", F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("term"))
            .join(candidates.select("term").distinct(), "term")
            .groupBy("term").agg(count("text_id").alias("n_term")), "term")

    # Everyday words are in far too many texts, which an estimate shows without
    # moving a row for each; its error is a twentieth, so twice the limit is safe.
    rare = staged(with_counts(together, F.approx_count_distinct).where(
        2 * F.col("n_both") >= min_share * F.col("n_term")).drop("n_term"), "privacy-rare")
    if rare.isEmpty():
        return rare.select("term")
    information = F.log(F.lit(float(texts)) / F.col("n_value"))
    mutual = F.log(F.col("n_both") * F.lit(float(texts)) / (F.col("n_term") * F.col("n_value")))
    return with_counts(rare, F.countDistinct).where(
        (information > 0) & (mutual >= threshold * information)
        & (F.col("n_both") >= min_share * F.col("n_term"))).select("term").distinct()


def find(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """Add ``spans``: direct identifiers and, of kind ``term``, revealing terms.

    Every row is returned.  Null and empty texts have no spans.  An input column
    named ``spans`` is replaced; all others pass through.
    """
    found = docs.withColumn("spans", identifiers(F.col(text)))
    terms = staged(revealing_terms(found.select(F.coalesce(text, F.lit("")).alias("text"), "spans"),
                                   **settings), "privacy-terms")
    if terms.isEmpty():
        return found
    # Occurrences are looked up by row, so no text is matched against the whole list.
    rows = found.withColumn("_row", F.xxhash64(text))
    hits = staged(rows.select("_row", F.explode(F.array_distinct(F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("term"))
        .join(terms, "term").groupBy("_row").agg(F.collect_set("term").alias("_terms")),
        "privacy-hits")
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    added = F.when(F.col("_terms").isNull(), F.array().cast(_SPANS)).otherwise(
        _locate(F.coalesce(text, F.lit("")), "term", pattern, lambda v: F.lit(True)))
    return rows.join(hits, "_row", "left").withColumn("spans", F.concat("spans", added)).select(
        *[F.col(f"`{c}`") for c in found.columns])


def sanitised(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The documents with each span replaced by its kind in capitals, such as ``<EMAIL>``.

    Where spans overlap, the one that starts first is replaced and the others go
    with it.  Null texts stay null.
    """
    def rewrite(spans: Column) -> Column:
        return F.aggregate(
            F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))),
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda a, s: F.when(s["start"] < a["at"], F.struct(
                F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
                    s["end"].alias("at"),
                    F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]),
                             F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("out"))),
            lambda a: F.concat(a["out"], F.substring(
                F.col(text), a["at"] + 1, F.length(F.col(text)))))

    found = find(docs, text, **settings)
    return found.withColumn(text, F.when(F.size("spans") > 0, rewrite(F.col("spans"))).otherwise(
        F.col(text))).select(*[F.col(f"`{c}`") for c in docs.columns])
