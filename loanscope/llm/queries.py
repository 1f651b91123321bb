"""The text operators applied to the stored ``documents`` table.

Each function takes the session and a folder of tables and returns one row for
each document (or for each piece of one).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm import (
    credentials,
    language,
    mixing,
    ngram_join,
    packing,
    pieces,
    privacy,
    quality,
    recompression,
    suffix_dedup,
    vector_codes,
    whitening,
)
from loanscope.llm.common import documents
from loanscope.sources.tables import table_path


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts behind the quality rules, and whether each document is kept."""
    rated = quality.assess(documents(spark, tables).select("doc_id", "text"))
    return rated.select(
        "doc_id", *[F.col(f"quality.measures.{c}").alias(c) for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed", "quality.kept", "quality.failed_rules")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from each document."""
    found = mixing.shares(documents(spark, tables))
    return found.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def language_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; one fifth of the ids is kept out of training."""
    docs = documents(spark, tables).select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    learned = language.learn(docs.where(~F.coalesce("held_out", F.lit(False))))
    return language.identify(docs, learned).select("doc_id", "held_out", "lang_pred", "score")


def _counted_spans(found: DataFrame, kinds: list[str], added: str) -> DataFrame:
    """Spans by kind, a digest of all but the ``added`` kind, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    direct = F.filter("spans", lambda s: s["kind"] != added)
    return found.select(
        "doc_id", *map(counted, kinds),
        F.sha2(listed(direct), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans as kind:start:end."""
    found = privacy.find(documents(spark, tables).select("doc_id", "text"))
    return _counted_spans(found, list(privacy.KINDS), "term")


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans as kind:start:end."""
    found = credentials.find(documents(spark, tables).select("doc_id", "text"))
    return _counted_spans(found, list(credentials.KINDS[:3]), "likely")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(documents(spark, tables)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    return pieces.count_pieces(documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_pieces")


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 90 percent of their three-word shingles."""
    return ngram_join.link(documents(spark, tables), width=3, percent=90)


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words each document keeps when sequences of 13 words are kept only where they come first."""
    return recompression.remove_repeats(documents(spark, tables)).drop("n_spans")


def without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes each document keeps when strings of 100 bytes are kept only where they come first."""
    return suffix_dedup.remove_repeats(documents(spark, tables)).withColumnRenamed("length", "n_bytes")


def embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The stored ``embeddings`` table of a folder of tables."""
    return spark.read.parquet(table_path(tables, "embeddings"))


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """A four-byte code for each vector, its squared error, and the error of all with its label."""
    coded, books = vector_codes.encode(embeddings(spark, tables))
    coded = coded.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), F.aggregate(
        "distances", F.lit(0).cast("long"), lambda a, d: a + d).alias("error"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The first 32 whitened components of each vector, one row for each component."""
    rows = embeddings(spark, tables).select("vec_id", "embedding")
    model = whitening.learn(rows, scale=64, offset=1_000_000)
    explained = [] if model is None else model.explained.tolist()
    return whitening.whiten(rows, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)).cast("array<double>"), "_at").alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))
