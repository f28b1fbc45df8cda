"""Fuzzy matching of customer names to suggest which ones refer to the same company.

Names that differ only in formatting or legal suffix normalize to the same stem. Blocking generates candidate pairs
of stems with nearly the same characters in any order, and the candidates are then filtered by edit distance.
"""

from pyspark.sql import DataFrame, SparkSession

from revspan.functions.text import strip_accents
from revspan.operators.relational import (
    aggregate,
    join_lookup,
    join_many_to_many,
    sums,
    union_all,
)
from revspan.sources.exports import parse_export_lines
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines, read_input

# Legal suffixes of company names, as they appear after punctuation is replaced with spaces.
LEGAL_FORMS = (
    "ab",
    "ag",
    "bv",
    "co",
    "co op",
    "company",
    "coop",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "llp",
    "lp",
    "ltd",
    "nv",
    "oy",
    "plc",
    "s a",
    "sa",
    "sarl",
)
# Allow one edit per LETTERS_PER_EDIT characters of the longer stem, capped at the cost of two transpositions.
LETTERS_PER_EDIT = 3
MAX_EDIT_DISTANCE = 4
# Approximate number of stems per task when generating and sorting blocking keys.
STEMS_PER_TASK = 5_000
# Blocks with more stems than this are paired with a salted join, which can spread the work across tasks.
LARGE_BLOCK = 250
_NAME_FORMS = ("stem", "in_order")


def _with_stems(names: DataFrame) -> DataFrame:
    """Add ``plain`` (alphanumerics only), ``stem`` (legal suffix removed) and ``in_order`` (stem with words sorted)."""
    words = rf"trim(regexp_replace(replace({strip_accents('name')}, '&', ' and '), r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' '))"
    trade_name = f"regexp_replace(words, '( ({'|'.join(LEGAL_FORMS)})){{1,3}}$', '') AS trade_name"
    return (
        names.selectExpr("*", f"{words} AS words")
        .selectExpr("*", trade_name)
        .selectExpr(
            *names.columns,
            "replace(words, ' ', '') AS plain",
            "replace(trade_name, ' ', '') AS stem",
            "array_join(sort_array(split(trade_name, ' ')), '') AS in_order",
        )
    )


def _deletion_variants_expr(hashes: str) -> str:
    """Build a SQL array of all deletions of up to ``spare`` characters, as (count, sum of deleted hashes) structs."""
    singles = (
        f"transform(array_distinct({hashes}), one -> struct(1 AS taken, one AS out))"
    )
    tail_pairs = f"transform(slice({hashes}, at + 2, size({hashes})), other -> struct(2 AS taken, one + other AS out))"
    doubles = f"array_distinct(flatten(transform({hashes}, (one, at) -> {tail_pairs})))"
    deletions = (
        f"IF(spare >= 1, {singles}, array()), IF(spare >= 2, {doubles}, array())"
    )
    return f"concat(array(struct(0 AS taken, 0L AS out)), {deletions})"


def _generate_blocking_keys(stems: DataFrame) -> DataFrame:
    """Return one row per stem (``member``) and blocking key, with the block size in ``members``.

    A key is the sum of a stem's character hashes after up to two deletions. As a result, keys ignore word order
    and transpositions, common words do not create large blocks, and the alphabet size bounds the keys per stem.
    The partition key ``route`` is derived from the digits and a third of the alphabet. Each stem is shuffled once
    per route and only then exploded into its much larger set of keys.
    """
    num_partitions = max(
        stems.count() // STEMS_PER_TASK,
        stems.sparkSession.sparkContext.defaultParallelism,
    )
    char_hashes = stems.repartition(num_partitions, "stem_id").selectExpr(
        "struct(stem_uses, stem_id, stem, leader.in_order) AS member",
        r"xxhash64(sort_array(regexp_extract_all(leader.name, r'\d+', 0))) AS digits",
        f"least(length(stem) DIV {LETTERS_PER_EDIT}, 2) AS spare",
        "sort_array(transform(regexp_extract_all(stem, '.', 0), letter -> shiftright(xxhash64(letter), 20))) AS hashes",
    )
    # At most two occurrences of a character can be deleted.
    deletable = "filter(hashes, (hash, at) -> NOT hash <=> get(hashes, at - 2))"
    split_hashes = char_hashes.selectExpr(
        "*",
        f"filter({deletable}, hash -> hash % 3 = 0) AS routing",
        f"filter({deletable}, hash -> hash % 3 != 0) AS others",
        "aggregate(hashes, 0L, (sum, hash) -> sum + IF(hash % 3 = 0, hash, 0)) AS routing_total",
        "aggregate(hashes, 0L, (sum, hash) -> sum + IF(hash % 3 = 0, 0, hash)) AS total",
    )
    routed = split_hashes.selectExpr(
        "*", f"inline({_deletion_variants_expr('routing')})"
    ).selectExpr(
        "member",
        "others",
        "total",
        "spare - taken AS spare",
        "xxhash64(digits, routing_total - out) AS route",
    )
    keys = routed.repartition(num_partitions, "route").selectExpr(
        "*", f"inline({_deletion_variants_expr('others')})"
    )
    return keys.selectExpr("member", "route", "total - out AS key").selectExpr(
        "*", "count(*) OVER (PARTITION BY key, route) AS members"
    )


def _close_stems(stems: DataFrame) -> DataFrame:
    """Pair each ``stem_id`` with every more frequent stem that shares a block and is within the edit distance limit.

    Candidate pairs are filtered in the task that generates them, so false positives are never shuffled.
    """
    # Keep members of large blocks as separate rows instead of collecting them into one array.
    skew_key = f"IF(members > {LARGE_BLOCK}, member.stem_id, NULL) AS alone"
    blocks = aggregate(
        _generate_blocking_keys(stems).filter("members > 1"),
        ["key", "route", skew_key],
        "collect_list(member) AS block",
    )
    max_edits = f"least(greatest(length(one.stem), length(other.stem)) DIV {LETTERS_PER_EDIT}, {MAX_EDIT_DISTANCE})"
    distance_checks = (
        f"levenshtein(one.{form}, other.{form}, {MAX_EDIT_DISTANCE}) BETWEEN 0 AND {max_edits}"
        for form in _NAME_FORMS
    )
    is_match = f"one < other AND ({' OR '.join(distance_checks)})"
    pair_ids = "struct(one.stem_id, other.stem_id AS matched_id)"
    candidates = blocks.selectExpr("*", "explode(block) AS one").selectExpr(
        "*", "explode(block) AS other"
    )
    filtered = candidates.filter(f"alone IS NOT NULL OR {is_match}").selectExpr(
        "IF(alone IS NULL, NULL, struct(xxhash64(key, route) AS key, one)) AS crowded",
        f"{pair_ids} AS pair",
    )
    filtered = materialize(filtered)
    skewed = filtered.filter("crowded IS NOT NULL").selectExpr("crowded.*")
    skewed_matches = join_many_to_many(
        skewed, skewed.toDF("key", "other"), ["key"], salt_by="one"
    ).filter(is_match)
    matches = (
        filtered.filter("crowded IS NULL")
        .selectExpr("pair")
        .union(skewed_matches.selectExpr(pair_ids))
    )
    return matches.selectExpr("pair.*").distinct()


def _edit_distance_expr(form: str) -> str:
    return f"levenshtein({form}, leader.{form})"


def _similarity_expr(form: str) -> str:
    return f"1 - {_edit_distance_expr(form)} / greatest(length({form}), length(leader.{form}))"


def find_name_matches(mentions: DataFrame) -> DataFrame:
    """Match each name to every similar, more frequent name, given rows of ``name`` and ``source``.

    ``match_kind`` is 'spelling' if only case, accents, spaces or punctuation differ, and
    'legal_form' if the legal suffix also differs. These names are matched to their most frequent
    variant, which serves as the canonical name for 'word_order' and 'typo' matches. ``similarity``
    ranges from 0 to 1 and ignores case, accents, spaces and punctuation.
    """
    name_counts = aggregate(mentions, ["name", "source"], "count(*) AS uses")
    names = aggregate(
        name_counts,
        ["name"],
        *sums("uses"),
        "array_join(sort_array(collect_set(source)), ',') AS sources",
    )
    names = materialize(_with_stems(names)).filter("stem != ''")
    canonical_name = "max(struct(uses, name, sources, plain, stem, in_order)) AS leader"
    stems = aggregate(names, ["stem"], "sum(uses) AS stem_uses", canonical_name)
    stems = materialize(stems.selectExpr("*", "unhex(md5(stem)) AS stem_id"))

    same_stem_matches = join_lookup(names, stems, ["stem"]).filter(
        "name != leader.name"
    )
    similar_stems = stems.selectExpr("stem_id", "leader.*").join(
        _close_stems(stems), "stem_id"
    )
    fuzzy_matches = similar_stems.join(
        stems.selectExpr("stem_id AS matched_id", "leader"), "matched_id"
    )
    match_specs = (
        (
            same_stem_matches,
            "IF(plain = leader.plain, 'spelling', 'legal_form')",
            _similarity_expr("plain"),
        ),
        (
            fuzzy_matches,
            "IF(in_order = leader.in_order, 'word_order', 'typo')",
            f"greatest({_similarity_expr('stem')}, {_similarity_expr('in_order')})",
        ),
    )
    return union_all(
        matches.selectExpr(
            "name AS customer_name",
            "sources",
            "leader.name AS matched_name",
            "leader.sources AS matched_sources",
            f"{kind} AS match_kind",
            f"{similarity} AS similarity",
        )
        for matches, kind, similarity in match_specs
    )


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar but non-identical names across both billing systems and the account records for manual review."""
    exports = parse_export_lines(read_input(spark, data_dir, "billing_exports"))
    mentions = [
        read_billing_lines(spark, data_dir).selectExpr(
            "customer_name AS name", "'billing' AS source"
        ),
        exports.selectExpr("account AS name", "'export' AS source"),
        read_input(spark, data_dir, "accounts").selectExpr(
            "customer_name AS name", "'accounts' AS source"
        ),
    ]
    return find_name_matches(union_all(mentions))
