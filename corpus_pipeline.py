"""From raw documents to packed training sequences.

``run(spark, tables)`` takes the stored ``documents`` through :data:`STAGES` in
order.  Each stage is a function of (spark, docs, tables) that works on all
documents its predecessor kept; all but the last return the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import language, mixing, ngram_join, packing, privacy
from loanscope.llm.common import documents, release, staged


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    Without any labelled text there is nothing to compare with, and all texts with a letter stay.
    """
    learned = language.learn(docs)
    if learned.isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, learned)
    return found.where(F.col("lang_pred") != language.UNDECIDED).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return ngram_join.first_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by placeholders."""
    return privacy.sanitised(docs).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def source_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the tokens into training sequences, each with the same mix of sources."""
    # The Python workers also serve the other stages, so they keep few words.
    return packing.pack(docs, kept_words=200_000)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("personal data", without_personal_data),
    ("mixing", source_weights),
    ("packing", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the stored documents; each reads what the last one wrote."""
    docs = documents(spark, tables)
    for position, (name, stage) in enumerate(STAGES):
        before, docs = docs, staged(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
        if position:
            release(before)
    return docs
