"""Quality rules: a threshold table compiled into one Spark projection.

Each :class:`Rule` bounds one measure of a document (lengths, symbol, stop-word
and line ratios).  :func:`assess` turns the whole table into column expressions
of a single ``select``: no shuffle, no join and no user-defined function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.llm.common import SPACE, let, words

SYMBOLS = "#*$%&|<>"
POSITION_BITS = 24      # of a sorted integer; the others are hash bits

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "a", "al", "and", "are", "au", "auf", "be", "das", "de", "del", "dem", "den", "der", "des",
    "die", "du", "ein", "eine", "el", "en", "est", "et", "for", "from", "have", "im", "in", "is",
    "ist", "it", "la", "las", "le", "les", "los", "mit", "nicht", "of", "on", "para", "pas", "por",
    "pour", "que", "qui", "se", "sich", "su", "sur", "that", "the", "this", "to", "un", "una",
    "und", "une", "von", "was", "with", "y", "zu",
]


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``measure`` is below ``low`` or above ``high``."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("word_length", "mean_word_length", 2.0, 12.0),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("stop_words", "distinct_stop_words", low=2),
    Rule("letters", "letter_ratio", low=0.6),
    Rule("capitals", "capital_ratio", high=0.5),
    Rule("repeated_lines", "repeated_line_ratio", high=0.5),
    Rule("ellipsis_lines", "ellipsis_line_ratio", high=0.3),
    Rule("bullet_lines", "bullet_line_ratio", high=0.9),
)


def repeated_words(w: Column) -> Column:
    """How many words of the array ``w`` lie in a three-word window that occurs
    at least twice in it, first occurrences included.

    Window hashes are sorted with their positions, so equal windows become
    neighbours: the cost is that of a sort, also for very long texts.
    """
    def covered(windows: Column) -> Column:
        # Plain integers sort fast: hash bits above, position below.  Neighbours
        # are then compared by their full hashes.  Where the positions need more
        # bits, pairs are sorted instead.
        low = (1 << POSITION_BITS) - 1
        packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(
            i.cast("bigint"))))
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        place = F.when(F.size(windows) <= low + 1, F.transform(
            packed, lambda x: x.bitwiseAND(F.lit(low)).cast("int"))).otherwise(
            F.transform(pairs, lambda x: x["i"]))

        def positions(s: Column) -> Column:
            return F.sort_array(F.filter(s, lambda i, j: let(F.get(windows, i), lambda h: (
                (h == F.get(windows, F.get(s, j - 1))) | (h == F.get(windows, F.get(s, j + 1)))))))

        located = let(place, positions)
        return F.aggregate(
            located,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(p, a["end"])).alias("n"),
                                  (p + 3).alias("end")),
            lambda a: a["n"])

    windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(
        F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, 0).otherwise(let(windows, lambda t: F.when(
        F.size(F.array_distinct(t)) == F.size(t), 0).otherwise(covered(t))))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column) -> Column:
    """All counts and ratios of one text as a struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        n = F.size(w)
        word_chars = F.length(F.array_join(w, ""))
        symbols = F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))
        others = F.length(text) - F.length(F.regexp_replace(text, r"[^\p{L}\x20\x09-\x0D]+", ""))
        letters = word_chars - others
        capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
        lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")

        def of_lines(x: Column) -> Column:
            n_lines = F.size(x)
            repeated = n_lines - F.size(F.array_distinct(x))
            ellipsis = F.size(F.filter(x, lambda s: F.rtrim(s).endswith("...")
                                       | F.rtrim(s).endswith("…")))
            bullets = F.size(F.filter(x, lambda s: F.substring(F.ltrim(s), 1, 1).isin(
                "-", "*", "•")))
            return F.struct(
                n.cast("long").alias("n_words"),
                word_chars.cast("long").alias("word_chars"),
                symbols.cast("long").alias("n_symbols"),
                repeated.cast("long").alias("n_dup_lines"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
                _ratio(word_chars, n).alias("mean_word_length"),
                _ratio(symbols, n).alias("symbols_per_word"),
                F.size(F.array_intersect(w, F.array(*[F.lit(s) for s in STOP_WORDS])))
                .cast("double").alias("distinct_stop_words"),
                _ratio(letters, word_chars).alias("letter_ratio"),
                _ratio(capitals, letters).alias("capital_ratio"),
                _ratio(repeated, n_lines).alias("repeated_line_ratio"),
                _ratio(ellipsis, n_lines).alias("ellipsis_line_ratio"),
                _ratio(bullets, n_lines).alias("bullet_line_ratio"),
            )

        return let(lines, of_lines)

    return let(words(text), of_words)


def assess(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
           min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Add ``quality``, a struct with every measure, ``base_failed``, the names of
    the ``failed_rules`` and ``kept``.

    ``base_failed`` marks documents with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` percent of their words in repeated
    three-word windows.  Null, empty and blank texts have no words and fail it.
    Every row is returned, repeated rows included; other columns pass through,
    except that an input column named ``quality`` is replaced.
    """
    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < min_words) | (
            100 * m["n_repeat_words"] > max_repeat_percent * m["n_words"])
        failures = []
        for rule in rules:
            outside = F.lit(False)
            if rule.low is not None:
                outside = outside | (m[rule.measure] < rule.low)
            if rule.high is not None:
                outside = outside | (m[rule.measure] > rule.high)
            failures.append(F.when(outside, F.lit(rule.name)))
        failed = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
        return F.struct(m.alias("measures"), base_failed.alias("base_failed"),
                        failed.alias("failed_rules"),
                        (~base_failed & (F.size(failed) == 0)).alias("kept"))

    return docs.withColumn("quality", let(measures(F.col(text)), verdict))
