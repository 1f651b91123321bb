"""Column expressions and helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.session import new_work_dir
from loanscope.sources.tables import table_path, write_and_read

# The six ASCII white-space characters; everything between them is a word.
SPACE = " \t\n\x0b\x0c\r"

# Where each intermediate table lies that this process wrote.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The stored ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(tables, "documents"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it.

    Spark may paste a column's expression into each place that names it; inside
    lambda functions that would evaluate it again for every array element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null, empty or blank text."""
    spaced = F.coalesce(text, F.lit(""))
    for other in SPACE[1:]:
        spaced = F.replace(spaced, F.lit(other), F.lit(" "))
    # Splitting at a plain character is several times faster than at a pattern.
    return F.array_remove(F.split(spaced, " "), "")


def map_documents(rows: DataFrame, function: Callable, added: str) -> DataFrame:
    """``mapInPandas`` over rows with a ``doc_id``, which comes first in the result.

    The id travels as text: pandas would turn a batch's integers into doubles if one is null.
    """
    kind = rows.schema["doc_id"].dataType
    return rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        function, f"doc_id string, {added}").withColumn("doc_id", F.col("doc_id").cast(kind))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only the step it was working
    on.  Shuffle files of finished steps are kept until the JVM notices that
    nothing refers to them, so it is asked to look after each step.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    out = write_and_read(df, path)
    _written[out] = path
    spark.sparkContext._jvm.System.gc()
    return out


def release(*tables: DataFrame) -> None:
    """Delete tables that :func:`staged` returned, once nothing will read them again."""
    for df in tables:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(df))
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
