"""Shared DataFrame helpers for normalizing document columns and materializing intermediate tables."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from revspan.sources.folders import scratch_folder

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
# Null text becomes an empty string, and invalid UTF-8 bytes become replacement characters.
TEXT = "make_valid_utf8(nvl(CAST(text AS STRING), ''))"
# SQL literal for a regex that matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(documents: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and any extra SQL expressions."""
    return documents.selectExpr(DOC_ID, f"{TEXT} AS text", *extra_exprs)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow table that grows with the corpus and is joined to the texts.

    The table is never broadcast, so trial runs use the same query plan as full runs, and the texts are never sorted.
    """
    return df.hint("shuffle_hash")


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to delete each write's shuffle files as soon as the write finishes."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about 1 MB, so that larger rows are sent to Python one at a time."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, "1m")


def stored(
    df: DataFrame, compression: str | None = None, rows_per_file: int | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    The result survives executor loss, so upstream shuffle files are released immediately. It also has accurate
    size statistics, which Spark uses to choose between a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    with enable_shuffle_cleanup(spark):
        writer.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
