"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range (FracMinHash).

All texts use the same hash threshold regardless of length. A paragraph's fingerprint is therefore a subset of the
fingerprint of any document containing it, and a collection's fingerprint is the union of its documents'
fingerprints. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspan.llm.frames import stored, select_texts
from revspan.operators.relational import aggregate, join_lookup

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8
# Sampled hashes the original needs for an estimate. The probability that all miss a 50% overlap is at most 2^-32.
MIN_SAMPLE_SIZE = 32
_MAX_HASH = 2**63 - 1


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, wrapping ``value`` in a single-element array so that Spark evaluates it only once."""
    return F.transform(F.array(value), func)[0]


def _sample_hashes(hashes: Column, fraction: float) -> Column:
    return F.filter(hashes, lambda value: value <= int(fraction * 2**63) - 1)


def fingerprint(
    text: Column,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
    *,
    keep_short: bool = False,
) -> Column:
    """Return the sorted, distinct sampled hashes of a text's lowercased word shingles.

    A text with fewer than ``shingle_words`` words forms one shingle. Null or blank text has an empty fingerprint.
    A short text may also have no hash below the threshold; with ``keep_short`` it then keeps all its hashes, so it
    can be distinguished from other such texts. Those hashes never match sampled ones, so estimates for longer texts
    are unaffected.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")

    def apply_sampling(hashes: Column) -> Column:
        sampled = _sample_hashes(hashes, fraction)
        return (
            _evaluate_once(
                sampled, lambda x: F.when(F.size(x) > 0, x).otherwise(hashes)
            )
            if keep_short
            else sampled
        )

    def sample_shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        hashes = F.transform(
            starts,
            lambda i: F.xxhash64(
                *(F.get(words, i + offset) for offset in range(shingle_words))
            ).bitwiseAND(_MAX_HASH),
        )
        return F.when(
            F.size(words) > 0, _evaluate_once(hashes, apply_sampling)
        ).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    return F.sort_array(F.array_distinct(_evaluate_once(words, sample_shingle_hashes)))


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the sorted union of two fingerprints."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also appear in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    overlap_ratio = F.try_divide(
        F.size(F.array_intersect(query, reference)), F.size(query)
    )
    return F.coalesce(overlap_ratio, (query == reference).cast("double"))


def fingerprint_to_hex(hashes: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return F.concat_ws(" ", F.transform(hashes, F.hex))


def fingerprint_documents(
    documents: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of each full text, regardless of length.

    Each input row produces one output row, including duplicates and rows with a null id, so empty input yields no
    rows. Null or empty text has an empty fingerprint, and duplicate shingles count once. Extra columns are ignored
    regardless of their names.
    """
    hashes = fingerprint(F.col("text"), fraction, shingle_words)
    return select_texts(documents).select("doc_id", hashes.alias("fingerprint"))


def compare_versions(
    df: DataFrame, original: str, *versions: str, fraction: float = SAMPLE_FRACTION
) -> DataFrame:
    """Fingerprint several text columns and estimate the containment of the original in each other version.

    Adds ``<column>_fingerprint`` for each text column and ``<column>_containment`` for each version, overwriting
    existing columns with those names. Both texts of a pair use the same sampling fraction. If the original has
    fewer than ``MIN_SAMPLE_SIZE`` sampled hashes, containment is computed exactly from all shingles; otherwise it
    is estimated from the fingerprints. Null or blank text is contained only in other null or blank text.
    """
    fingerprint_cols = {
        column: f"{column}_fingerprint" for column in (original, *versions)
    }
    df = df.withColumns(
        {
            name: fingerprint(df[column], fraction, keep_short=True)
            for column, name in fingerprint_cols.items()
        }
    )
    original_hashes = df[fingerprint_cols[original]]

    def compute_containment(column: str) -> Column:
        full_fingerprints = F.array(
            fingerprint(df[original], 1), fingerprint(df[column], 1)
        )
        exact = _evaluate_once(
            full_fingerprints, lambda pair: containment(pair[0], pair[1])
        )
        estimate = containment(original_hashes, df[fingerprint_cols[column]])
        return F.when(
            F.size(_sample_hashes(original_hashes, fraction)) < MIN_SAMPLE_SIZE, exact
        ).otherwise(estimate)

    return df.withColumns(
        {f"{column}_containment": compute_containment(column) for column in versions}
    )


def merge_collection(fingerprints: DataFrame) -> DataFrame:
    """Return the union of all fingerprints as one row per ``hash``, since its size grows with the collection."""
    return (
        fingerprints.selectExpr("explode_outer(fingerprint) AS hash")
        .dropna()
        .distinct()
    )


def compute_collection_containment(
    fingerprints: DataFrame, collection: DataFrame
) -> DataFrame:
    """Return ``n_hashes`` and ``containment`` in a merged collection for each ``doc_id`` (0 if it has no hashes).

    Rows with the same id, including a null id, are merged into one document.
    """
    hashes = stored(
        fingerprints.selectExpr(
            "doc_id", "explode_outer(fingerprint) AS hash"
        ).distinct()
    )
    joined = join_lookup(
        hashes, collection.selectExpr("hash", "true AS found"), ["hash"], "left"
    )
    return aggregate(
        joined,
        ["doc_id"],
        "count(hash) AS n_hashes",
        "count(found) / greatest(count(hash), 1) AS containment",
    )
