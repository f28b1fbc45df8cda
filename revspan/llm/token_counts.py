"""Token counting backed by a persistent cache, so each text is encoded only once per tokenizer version."""

from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.llm.batches import rebatch_by_size
from revspan.llm.frames import stored, select_texts
from revspan.llm.vocabularies import shipped_encoder, get_tokenizer_version
from revspan.operators.relational import aggregate, join_lookup
from revspan.sources.folders import Folder
from revspan.sources.inputs import create_small_dataframe

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


def _read_cached_counts(texts: DataFrame, path: str) -> DataFrame:
    spark = texts.sparkSession
    if Folder(spark, path).last_name("part-*") is None:
        return create_small_dataframe(spark, [], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(path)


def _compute_token_counts(texts: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    encoder_factory = shipped_encoder(texts.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = encoder_factory()
        for batch in rebatch_by_size(batches):
            digests = batch["digest"].unique()
            ids = encode(batch["text"].take(pc.index_in(digests, batch["digest"])))
            yield pa.record_batch({"digest": digests, "n_tokens": ids.value_lengths()})

    return (
        texts.select("digest", "text")
        .mapInArrow(count_batch_tokens, CACHE_SCHEMA)
        .distinct()
    )


def count_tokens(
    documents: DataFrame,
    tokenizer_path: Path | str,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cache_hit`` for each document's full text.

    ``cache_dir`` stores counts keyed by tokenizer version and SHA-256 of the normalised text. One document is
    encoded per uncached digest, and the new counts are appended before this function returns. An interrupted
    run is safe to retry, but the cache does not support concurrent writers.

    By default, normalisation only repairs invalid UTF-8 and replaces null with an empty string, since anything more
    would change the count. ``normalise`` applies an extra transformation before counting. Returns one row per input
    row, including duplicates and null ids. Empty text has no tokens, and there is no limit on text length.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    cache_path = f"{cache_dir}/tokenizer={get_tokenizer_version(tokenizer_path)}"
    texts = select_texts(documents)
    if normalise:
        texts = select_texts(texts.withColumn("text", normalise(F.col("text"))))
    texts = texts.selectExpr("*", "unhex(sha2(text, 256)) AS digest")
    digests = stored(
        texts.selectExpr(
            "doc_id", "digest", "CAST(octet_length(text) AS BIGINT) AS n_bytes"
        )
    )

    unique_digests = aggregate(digests, ["digest"], "min(doc_id) AS doc_id")
    cache_misses = stored(
        unique_digests.join(
            _read_cached_counts(texts, cache_path), "digest", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        uncached_texts = join_lookup(
            texts, cache_misses, ["doc_id", "digest"], "left_semi"
        )
        _compute_token_counts(uncached_texts, tokenizer_path).write.parquet(
            cache_path, "append"
        )

    entries = _read_cached_counts(texts, cache_path).unionByName(
        cache_misses.selectExpr("digest", "true AS missed"), True
    )
    counts = aggregate(
        entries,
        ["digest"],
        "max(n_tokens) AS n_tokens",
        "count(missed) = 0 AS cache_hit",
    )
    return join_lookup(digests, counts, ["digest"], "left").drop("digest")
