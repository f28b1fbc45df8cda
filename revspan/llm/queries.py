"""Jobs that run the operators on the ``documents`` and ``pages`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from revspan.llm import bpe, warc
from revspan.llm.languages import identify_languages, train_language_model
from revspan.llm.licenses import scan_licenses
from revspan.llm.line_templates import drop_recurring_lines
from revspan.llm.near_duplicates import find_near_duplicates
from revspan.llm.quality import evaluate_quality
from revspan.llm.token_counts import count_tokens
from revspan.llm.vocabularies import resolve_tokenizer_file
from revspan.sources.folders import scratch_folder
from revspan.sources.inputs import read_input

CONTEXT_TOKENS = 4096
# Hold out 25% of the documents from training to evaluate language identification.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes for verification."""
    ranks_path = resolve_tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    return bpe.decode(
        bpe.encode(read_input(spark, data_dir, "documents"), ranks_path), ranks_path
    ).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every page to WARC archives under ``output``, then read them back and return their index."""
    output = output or scratch_folder(spark)
    warc.write_archives(read_input(spark, data_dir, "pages"), f"{output}/archives")
    return warc.index_archives(spark, f"{output}/archives", f"{output}/quarantine")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens and flag documents that exceed the context window. Uses an empty cache if ``cache`` is not set."""
    model_path = resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(
        read_input(spark, data_dir, "documents"),
        model_path,
        cache or scratch_folder(spark),
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "cache_hit",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the base rules and the thresholds for its language and source."""
    return evaluate_quality(read_input(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return find_near_duplicates(read_input(spark, data_dir, "documents"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report which were removed from each document."""
    return drop_recurring_lines(read_input(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, and the most restrictive one."""
    return scan_licenses(read_input(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents, and predict the language of every document."""
    documents = read_input(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(f"NOT {HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "lang_pred", "score", "languages"
    )
