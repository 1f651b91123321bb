"""Secrets in texts: assigned values, access keys, long hexadecimal strings, and their like.

Patterns find secrets that say what they are, such as ``token = ...``.  These labelled
credentials teach one probabilistic automaton for each kind what a credential looks like.
Every other run of credential characters is then scored: one that fits a learned format,
and is far less likely as ordinary text, is a secret too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.automata import Automaton
from loanscope.llm.common import staged
from loanscope.llm.vectors import others

KINDS = ("assign", "access", "hex", "likely")
# Searched in lower-cased bytes, which keep their places; letters outside ASCII stay as they are.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
# A shorter run holds no match of the full length, so the length can be part of the pattern.
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def scan(text: str | None) -> list[tuple[str, int, int, str]]:
    """Labelled secrets and other candidates of a text: (kind, start, end, credential).

    Offsets count code points, ends are exclusive.  Candidates, of kind ``other``, are runs
    of at least 16 credential characters that touch no labelled secret.  A null text has none.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    found = [("assign", m.start(), m.end(), data[m.start(1):m.end()])
             for m in _ASSIGN.finditer(data.lower()) if m.end() - m.start(1) >= 6]
    found += [(kind, m.start(), m.end(), m[0]) for kind, pattern in (("access", _ACCESS), ("hex", _HEX))
              for m in pattern.finditer(data)]
    taken = sorted((start, end) for _, start, end, _ in found)
    reach = np.maximum.accumulate([end for _, end in taken]) if taken else np.zeros(0, int)
    starts = np.array([start for start, _ in taken], int)
    for m in _CANDIDATE.finditer(data):
        before = np.searchsorted(starts, m.end())
        if not before or reach[before - 1] <= m.start():
            found.append(("other", m.start(), m.end(), m[0]))
    if found and len(data) != len(text or ""):
        # Code points before each byte: all bytes but those that continue a character.
        points = np.append(0, np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))
        found = [(kind, int(points[start]), int(points[end]), value) for kind, start, end, value in found]
    return [(kind, start, end, value.decode()) for kind, start, end, value in found]


@dataclass
class Format:
    """What credentials of one kind look like.

    ``floor`` is the log likelihood per character that 95% of the examples reach.
    """
    automaton: Automaton
    floor: float

    @classmethod
    def of(cls, examples: list[str]) -> Format:
        learned = Automaton(examples).merge()
        return cls(learned, float(np.quantile([learned.log_likelihood(v) / len(v) for v in examples], 0.05)))

    def fits(self, text: str, least: float = -np.inf) -> bool:
        score = self.automaton.log_likelihood(text)
        return score >= max(self.floor * len(text), least)


@dataclass
class Judge:
    """Tells credentials from ordinary text."""
    formats: list[Format]
    ordinary: Automaton
    margin: float

    def accepts(self, text: str) -> bool:
        """Whether a candidate is a credential; plain words and plain numbers never are."""
        if text.isdigit() or not any(map(str.isdigit, text)):
            return False
        least = self.ordinary.log_likelihood(text) + self.margin
        return any(f.fits(text, least) for f in self.formats)


def scanned(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` with what :func:`scan` finds; the text column is left out."""
    @F.pandas_udf(_SPANS)
    def look(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s)) for s in scan(t)] for t in texts],
                         dtype=object)

    return docs.select(*others(docs, text, "spans"), look(F.col(text)).alias("spans"))


def learn(found: DataFrame, sample: int = 500, margin: float = 12.0) -> Judge:
    """Infer formats from the spans of :func:`scanned`.

    Each automaton learns from at most ``sample`` different credentials of its kind, and the
    one for ordinary text from as many other candidates: those with the smallest hashes, so
    that the choice depends on the texts alone.  ``margin`` is the least difference in log
    likelihood between a credential and ordinary text.
    """
    values = found.select(F.inline("spans")).select("kind", "value").distinct()

    def examples(kind: str) -> list[str]:
        rows = values.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(sample)
        return sorted(r["value"] for r in rows.collect())

    formats = [Format.of(seen) for seen in map(examples, KINDS[:3]) if seen]
    # Unlabelled credentials must not teach what ordinary text is.
    ordinary = [v for v in examples("other") if not any(f.fits(v) for f in formats)]
    return Judge(formats, Automaton(ordinary).merge(), margin)


def judged(found: DataFrame, judge: Judge) -> DataFrame:
    """Keep labelled secrets, and candidates that fit a format as kind ``likely``; by start, then kind."""
    @F.pandas_udf(_SPANS)
    def choose(spans: pd.Series) -> pd.Series:
        kept = [[s if s["kind"] != "other" else {**s, "kind": "likely"} for s in row
                 if s["kind"] != "other" or judge.accepts(s["value"])] for row in spans]
        return pd.Series([sorted(row, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for row in kept],
                         dtype=object)

    return found.withColumn("spans", F.when(F.size("spans") > 0, choose("spans")).otherwise(F.col("spans")))


def find(docs: DataFrame, text: str = "text", **settings) -> DataFrame:
    """The documents with ``spans``, an array of (kind, start, end, value), in place of their text.

    ``assign``: a value of 6 or more characters given to a password, secret, token or API key;
    ``access``: an access key id; ``hex``: 24 or more hexadecimal digits; ``likely``: what the
    formats learned from these recognise.  ``settings`` go to :func:`learn`.  Every row is
    returned, repeated ones too; null and empty texts have no spans.  An input column named
    ``spans`` is replaced.
    """
    found = staged(scanned(docs, text), "credential-candidates")
    return judged(found, learn(found, **settings))
