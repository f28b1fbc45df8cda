"""Quality rules with adaptive thresholds per language and source, implemented entirely in Spark SQL.

Each document ratio is counted in a sketch with logarithmic buckets (Masson et al., "DDSketch"). Sketches
merge by adding counts, so they are aggregated before any shuffle and give the same quantiles regardless of
merge order. The thresholds are Tukey fences around the quartiles: unlike a percentile cutoff, they reject
nothing from an entirely clean source.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from revspan.llm.frames import WORD_PATTERN, stored, select_texts
from revspan.operators.relational import aggregate, join_lookup

WINDOW_WORDS = 5
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
# Ratio of a bucket's upper to lower bound (quantiles are accurate to 1%), and the floor value that represents zero.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4
# Ratios are noisier below this word count, so the fences widen by a factor of sqrt(MIN_STABLE_WORDS / n_words).
MIN_STABLE_WORDS = 100


@dataclass(frozen=True)
class QualityRule:
    """A ratio expression, a minimum IQR for groups where it barely varies, and whether low outliers also fail."""

    ratio: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": QualityRule("word_chars / n_words", 0.3, two_sided=True),
    "symbols": QualityRule("n_symbols / n_words", 0.02),
    "duplicate_lines": QualityRule("n_dup_lines / n_lines", 0.1),
    "repeated_words": QualityRule("n_repeat_words / n_words", 0.06),
}

_GROUP_COLUMNS = ("CAST(lang AS STRING) AS lang", "CAST(source AS STRING) AS source")
# Grouping levels that supply a document's reference quartiles, in order of preference.
_LEVELS = {"in_source": ["lang", "source"], "in_language": ["lang"]}


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add the count of words covered by repeated n-grams. N-grams are sorted only for texts with duplicate hashes."""
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    starts = f"sequence(0, size(words) - {WINDOW_WORDS})"
    n_distinct_hashes = (
        f"size(array_distinct(transform({starts}, i -> xxhash64({ngram_words}))))"
    )
    sorted_ngrams = f"""
        IF(size(words) > {WINDOW_WORDS} AND {n_distinct_hashes} <= size(words) - {WINDOW_WORDS},
           sort_array(transform({starts}, i -> struct(concat_ws(' ', {ngram_words}) AS phrase, i AS start))),
           array())"""
    is_duplicate = (
        "w.phrase = get(windows, i - 1).phrase OR w.phrase = get(windows, i + 1).phrase"
    )
    newly_covered = f"(start, i) -> least({WINDOW_WORDS}, start - get(repeats, i - 1))"
    return (
        df.selectExpr("*", f"{sorted_ngrams} AS windows")
        .selectExpr(
            "*",
            f"sort_array(filter(windows, (w, i) -> {is_duplicate}).start) AS repeats",
        )
        .selectExpr(
            "*",
            f"aggregate(transform(repeats, {newly_covered}), 0L, (sum, n) -> sum + n) AS n_repeat_words",
        )
    )


def compute_text_signals(documents: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules, alongside the original ``row``, ``lang`` and ``source``."""
    parsed = select_texts(documents, *_GROUP_COLUMNS, "struct(*) AS row").selectExpr(
        "*",
        f"regexp_extract_all(text, {WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN}) AS lines",
    )
    return _with_repeat_words(parsed).selectExpr(
        "doc_id",
        "row",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
    )


def build_ratio_sketches(signals: DataFrame) -> DataFrame:
    """Return the count ``n`` of documents with at least one word per ``lang``, ``source``, ``rule`` and ``bucket``.

    Sketch tables can be merged with a union to cover all their documents.
    """
    ratios = ", ".join(f"'{name}', {rule.ratio}" for name, rule in RULES.items())
    values = signals.filter("n_words > 0").selectExpr(
        "lang", "source", f"stack({len(RULES)}, {ratios}) AS (rule, x)"
    )
    bucket_expr = (
        f"ceil(log({BUCKET_GROWTH}D, greatest(x, {MIN_SKETCH_VALUE}D))) AS bucket"
    )
    return aggregate(values, ["lang", "source", "rule", bucket_expr], "count(*) AS n")


def quartiles(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the sketches per ``keys`` into ``n_documents`` and ``quartiles``, a map from rule to (low, high)."""
    partition_cols = ", ".join([*keys, "rule"])
    ranked = aggregate(sketches, [*keys, "rule", "bucket"], "sum(n) AS n").selectExpr(
        *keys,
        "rule",
        f"2 * pow({BUCKET_GROWTH}D, bucket) / {1 + BUCKET_GROWTH}D AS x",
        f"sum(n) OVER (PARTITION BY {partition_cols} ORDER BY bucket) AS rank",
        f"sum(n) OVER (PARTITION BY {partition_cols}) AS total",
    )
    iqr_bounds = "struct(min(IF(4 * rank >= total, x, NULL)) AS low, min(IF(4 * rank >= 3 * total, x, NULL)) AS high)"
    per_rule = aggregate(
        ranked, [*keys, "rule"], "max(total) AS total", f"{iqr_bounds} AS ends"
    )
    return aggregate(
        per_rule,
        keys,
        "max(total) AS n_documents",
        "map_from_entries(collect_list(struct(rule, ends))) AS quartiles",
    )


def _rule_violation_expr(name: str, rule: QualityRule, iqr_factor: float) -> str:
    q1 = f"usual['{name}'].low"
    q3 = f"usual['{name}'].high"
    margin = f"{iqr_factor} * greatest({q3} - {q1}, {rule.least_spread}) * sqrt(greatest(1, {MIN_STABLE_WORDS} / n_words))"
    distance = f"greatest({rule.ratio} - {q3}, {f'{q1} - {rule.ratio}' if rule.two_sided else 0})"
    return f"IF(n_words > 0 AND {distance} > {margin}, '{name}', NULL)"


def _apply_quality_rules(
    signals: DataFrame,
    iqr_factor: float,
    min_group_size: int,
    earlier: DataFrame | None,
) -> DataFrame:
    signals = stored(signals)
    sketches = build_ratio_sketches(signals)
    sketches = stored(sketches if earlier is None else sketches.unionByName(earlier))
    for level, keys in _LEVELS.items():
        group_stats = quartiles(sketches, keys).filter(
            f"n_documents >= {min_group_size}"
        )
        signals = join_lookup(
            signals,
            stored(group_stats.selectExpr(*keys, f"quartiles AS {level}")),
            keys,
            "left",
        )
    corpus_quartiles = stored(quartiles(sketches, []).select("quartiles")).scalar()
    violation_exprs = ", ".join(
        _rule_violation_expr(name, rule, iqr_factor) for name, rule in RULES.items()
    )
    return (
        signals.withColumn("in_corpus", corpus_quartiles)
        .selectExpr(
            "*",
            "coalesce(in_source, in_language, in_corpus) AS usual",
            f"{BASE_FAILED} AS base_failed",
        )
        .selectExpr("*", f"array_compact(array({violation_exprs})) AS broken_rules")
        .selectExpr("*", "NOT base_failed AND size(broken_rules) = 0 AS kept")
    )


def evaluate_quality(
    documents: DataFrame,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each document's counts along with ``base_failed``, ``kept`` and ``broken_rules``.

    A rule is violated when its ratio is more than ``iqr_factor`` interquartile ranges outside the quartiles for the
    document's language and source. Groups with fewer than ``min_group_size`` documents fall back to the language's
    quartiles, then the corpus's. ``earlier`` adds ``build_ratio_sketches`` output from previously seen documents.

    Returns one row per input row, including duplicates and null ids. A null language or source forms its own group,
    a ratio exactly on a threshold passes, and null or empty text has no words and so fails the base rules. Long texts
    are not truncated. Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = _apply_quality_rules(
        compute_text_signals(documents).drop("row"), iqr_factor, min_group_size, earlier
    )
    return results.select("doc_id", *count_cols, "base_failed", "kept", "broken_rules")


def filter_by_quality(
    documents: DataFrame,
    iqr_factor: float = 3.0,
    min_group_size: int = 30,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all columns unchanged.

    Each row is materialised with its counts, which avoids joining the results back to the texts.
    """
    return (
        _apply_quality_rules(
            compute_text_signals(documents), iqr_factor, min_group_size, earlier
        )
        .filter("kept")
        .select("row.*")
    )


# Readable reference implementation of the base counts in DuckDB SQL, for tests to compare against.
BASE_COUNTS_SQL = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM placed
), covered AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM parsed LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
"""
