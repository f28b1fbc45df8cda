"""Boilerplate removal by mining line templates with a fixed-depth tree, as in log parsing.

Masking obviously variable tokens (numbers, email addresses, URLs) produces a line's shape. Following He et al.,
"Drain", each shape is routed to a leaf by its token count and leading tokens. Within a leaf, tokens that differ
between similar shapes are also treated as variable. This uses counts over the whole leaf rather than input order,
so the templates are independent of how the corpus is partitioned.

Long lines (passages) do not match across documents by chance, so they count as duplicates at a lower frequency.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revspan.llm.batches import hash_strings, rebatch_by_size
from revspan.llm.frames import DOC_ID, TEXT, stored, select_texts, disable_broadcast
from revspan.llm.minhash import MinHash
from revspan.operators.relational import aggregate, join_lookup

WILDCARD = "<*>"
VARIABLE_TOKEN = r"[^ ]*(?:[0-9@]|://)[^ ]*"
# Skew threshold: leaves with more tokens are aggregated across tasks instead of in one. Does not affect results.
CROWDED_LEAF_TOKENS = 200_000

# Distinguishes rows with the same id but different text.
_DOC_KEY = f"xxhash64(bigint(doc_id), {TEXT}) AS doc_key"


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for line parsing and boilerplate removal.

    A template is recurring if it appears in at least ``min_documents`` documents. ``keep_first`` retains it in the
    document with the lowest id, so a widely copied article is not lost entirely. A shape is generalised only if
    more than half of its tokens, and at least ``min_constants``, remain constant.

    A line longer than ``passage_tokens`` tokens is also recurring if it appears verbatim in two documents. Unless its
    template is recurring, it is retained in the document with the lowest id and in that document's near duplicates
    (as defined by ``near_copies``), which are left intact so they can still be detected as near duplicates.
    """

    leading_tokens: int = 2
    min_constants: int = 4
    min_documents: int = 5
    keep_first: bool = False
    passage_tokens: int = 50
    near_copies: MinHash = MinHash()


def _extract_line_shapes(
    batches: Iterator[pa.RecordBatch], passage_tokens: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        lines = pc.split_pattern(batch["text"], "\n")
        row_indices = lines.value_parent_indices().to_numpy()
        line_nos = (
            np.arange(len(row_indices), dtype=np.int32)
            - lines.offsets.to_numpy()[row_indices]
        )
        normalised = pc.replace_substring_regex(
            pc.ascii_trim_whitespace(lines.flatten()), r"[\t-\r ]{2,}|[\t-\r]", " "
        )
        masked = pc.replace_substring_regex(normalised, VARIABLE_TOKEN, WILDCARD)
        n_tokens = pc.count_substring(normalised, " ").to_numpy().astype(np.int32) + 1
        # A line of mostly variable tokens is data, not a template, so leave it unmasked to match only exact duplicates.
        shapes = pc.if_else(
            2 * pc.count_substring(masked, WILDCARD).to_numpy() <= n_tokens,
            masked,
            normalised,
        )
        keys = {name: batch[name].take(row_indices) for name in ("doc_id", "doc_key")}
        is_passage = n_tokens > passage_tokens
        passage_ids = np.zeros(len(row_indices), np.int64)
        passage_ids[is_passage] = hash_strings(normalised.filter(is_passage)).view(
            np.int64
        )
        keys["passage_id"] = pa.array(passage_ids, mask=~is_passage)
        parsed = pa.record_batch(
            keys | {"line_no": line_nos, "n_tokens": n_tokens, "shape": shapes}
        )
        yield parsed.filter(pc.not_equal(normalised, ""))


def _parse_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return one row per non-blank line with its ``shape``, ``leaf`` and, for long lines, ``passage_id``."""
    schema = "doc_id BIGINT, doc_key BIGINT, passage_id BIGINT, line_no INT, n_tokens INT, shape STRING"
    leaf_expr = f"xxhash64(n_tokens, substring_index(shape, ' ', {tree.leading_tokens})) AS leaf"
    lines = select_texts(documents, _DOC_KEY).mapInArrow(
        lambda batches: _extract_line_shapes(batches, tree.passage_tokens), schema
    )
    return lines.selectExpr("*", leaf_expr, "xxhash64(shape) AS shape_id")


def _count_support_within_tasks(shapes: DataFrame) -> DataFrame:
    def count_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            supports, most_common = [], []
            for leaf in batch["shapes"]:
                lines = [shape.split(" ") for shape in leaf.as_py()]
                counts = [Counter(tokens) for tokens in zip(*lines, strict=True)]
                supports += (
                    np.fromiter(map(Counter.get, counts, tokens), np.int64)
                    for tokens in lines
                )
                most_common += [
                    " ".join(
                        max(zip(counter.values(), counter, strict=True))[1]
                        for counter in counts
                    )
                ] * len(lines)
            leaves = batch["leaf"].take(batch["shapes"].value_parent_indices())
            flat_shapes = batch["shapes"].flatten()
            yield pa.record_batch(
                {
                    "leaf": leaves,
                    "shape": flat_shapes,
                    "support": supports,
                    "usual": most_common,
                }
            )

    leaves = aggregate(shapes, ["leaf", "n_tokens"], "collect_list(shape) AS shapes")
    return leaves.mapInArrow(
        count_support, "leaf BIGINT, shape STRING, support ARRAY<BIGINT>, usual STRING"
    )


def _count_support_across_tasks(shapes: DataFrame) -> DataFrame:
    position_keys = ["leaf", "place"]
    token_keys = ["leaf", "place", "token"]
    tokens = shapes.selectExpr(
        "leaf",
        "xxhash64(shape) AS shape_id",
        "posexplode(split(shape, ' ')) AS (place, token)",
    )
    counts = aggregate(tokens, token_keys, "count(*) AS n")
    counts = join_lookup(
        counts,
        aggregate(counts, position_keys, "max(struct(n, token)).token AS usual"),
        position_keys,
    )
    sorted_tokens_expr = (
        "sort_array(collect_list(struct(place, token, n, usual))) AS line"
    )
    return aggregate(
        join_lookup(tokens, counts, token_keys),
        ["leaf", "shape_id"],
        sorted_tokens_expr,
    ).selectExpr(
        "leaf",
        "concat_ws(' ', line.token) AS shape",
        "line.n AS support",
        "concat_ws(' ', line.usual) AS usual",
    )


def _generalise_shapes(
    lines: DataFrame, occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the ``template_id`` of each shape that is generalised within its leaf.

    A token's support is the number of distinct shapes in the leaf with that token at that position. A shape's level
    is the support reached by a majority of its tokens, and tokens with at most half that support are variable. The
    template id is computed by filling variable positions with the leaf's most common tokens (``usual``), so a line
    with a typo or a rare field value maps to the same template as the common line.
    """
    leaves = aggregate(
        occurrences.filter(f"n_tokens > {tree.min_constants}"),
        ["leaf"],
        f"count(*) >= {tree.min_documents} AND min(shape_id) < max(shape_id) AS varies",
        f"sum(n_tokens) > {CROWDED_LEAF_TOKENS} AS crowded",
    )
    candidate_lines = join_lookup(lines, stored(leaves.filter("varies")), ["leaf"])
    shapes = stored(
        candidate_lines.select("leaf", "n_tokens", "crowded", "shape").distinct()
    )
    shape_support = _count_support_within_tasks(shapes.filter("NOT crowded")).union(
        _count_support_across_tasks(shapes.filter("crowded"))
    )
    constant_tokens_expr = "zip_with(split(shape, ' '), support, (token, n) -> IF(2 * n > level, token, NULL))"
    filled_expr = "concat_ws(' ', zip_with(steady, split(usual, ' '), (token, filler) -> coalesce(token, filler)))"
    template_expr = f"IF(size(filter(steady, token -> token != '{WILDCARD}')) >= constants, {filled_expr}, shape)"
    return (
        shape_support.selectExpr(
            "*",
            f"greatest(int(size(support) / 2) + 1, {tree.min_constants}) AS constants",
        )
        .selectExpr("*", "sort_array(support, false)[constants - 1] AS level")
        .selectExpr("*", f"IF(level > 1, {constant_tokens_expr}, array()) AS steady")
        .selectExpr(
            "leaf",
            "xxhash64(shape) AS shape_id",
            f"xxhash64({template_expr}) AS template_id",
        )
    )


def _find_repeated_passages(
    documents: DataFrame, occurrences: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Find duplicate passages below the template threshold, excluding the first document and its near duplicates."""
    keys = ["doc_key", "doc_id"]
    minhash = tree.near_copies
    passages = occurrences.filter("passage_id IS NOT NULL")
    first_doc_expr = "min(struct(doc_id IS NULL, doc_id, doc_key)) AS first"
    counts = aggregate(
        passages,
        ["passage_id"],
        "count(DISTINCT doc_key) AS n_documents",
        first_doc_expr,
    )
    duplicates = join_lookup(
        passages,
        counts.filter(f"n_documents > 1 AND n_documents < {tree.min_documents}"),
        ["passage_id"],
    )
    later_occurrences = duplicates.filter("doc_key != first.doc_key").selectExpr(
        "*", "first.doc_key AS first_key"
    )
    pairs = stored(
        aggregate(
            later_occurrences, [*keys, "first_key"], "collect_set(line_no) AS line_nos"
        )
    )
    paired_doc_keys = pairs.selectExpr(
        "explode(array(doc_key, first_key)) AS doc_key"
    ).distinct()
    texts = stored(
        join_lookup(
            select_texts(documents, _DOC_KEY),
            disable_broadcast(paired_doc_keys),
            ["doc_key"],
            "left_semi",
        ).distinct()
    )
    first_texts = texts.selectExpr("doc_key AS first_key", "text AS first_text")

    def exclude_near_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = (
                (minhash.shingles(text.as_py()) for text in batch[name])
                for name in ("text", "first_text")
            )
            is_near_duplicate = np.fromiter(map(minhash.is_link, *shingle_sets), bool)
            yield batch.select([*keys, "line_nos"]).filter(~is_near_duplicate)

    text_pairs = join_lookup(
        join_lookup(pairs, texts, keys), first_texts, ["first_key"]
    ).filter("text != first_text")
    passages_to_drop = text_pairs.mapInArrow(
        exclude_near_duplicates, "doc_key BIGINT, doc_id BIGINT, line_nos ARRAY<INT>"
    )
    return passages_to_drop.selectExpr(*keys, "explode(line_nos) AS line_no")


def _find_recurring_lines(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the line numbers to remove as ``dropped_lines``, with one row per affected document."""
    lines = _parse_lines(documents, tree)
    occurrences = stored(lines.drop("shape"))
    templates = stored(_generalise_shapes(lines, occurrences, tree)).filter(
        "template_id != shape_id"
    )
    line_templates = stored(
        join_lookup(occurrences, templates, ["shape_id", "leaf"], "left").selectExpr(
            "doc_id",
            "doc_key",
            "line_no",
            "leaf",
            "nvl(template_id, shape_id) AS template_id",
        )
    )
    keys = ["template_id", "leaf"]
    counts = aggregate(
        line_templates,
        keys,
        "count(DISTINCT doc_key) AS n_documents",
        "min(doc_id) AS first_id",
    )
    lines_to_drop = join_lookup(
        line_templates, counts.filter(f"n_documents >= {tree.min_documents}"), keys
    )
    if tree.keep_first:
        lines_to_drop = lines_to_drop.filter("NOT doc_id <=> first_id")
    lines_to_drop = lines_to_drop.select("doc_key", "doc_id", "line_no").union(
        _find_repeated_passages(documents, occurrences, tree)
    )
    return stored(
        aggregate(
            lines_to_drop,
            ["doc_key", "doc_id"],
            "sort_array(collect_set(line_no)) AS dropped_lines",
        )
    )


def _clean_documents(documents: DataFrame, tree: TemplateTree) -> DataFrame:
    rows = documents.selectExpr(DOC_ID, _DOC_KEY, "struct(*) AS row")
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped_lines), line_no -> lines[line_no])"
    return (
        join_lookup(
            rows,
            disable_broadcast(_find_recurring_lines(documents, tree)),
            ["doc_key", "doc_id"],
            "left",
        )
        .selectExpr(
            "*", r"IF(dropped_lines IS NULL, NULL, split(row.text, '\n')) AS lines"
        )
        .selectExpr(
            "*",
            rf"IF(dropped_lines IS NULL, row.text, concat_ws('\n', {retained_lines_expr})) AS text",
        )
    )


def drop_recurring_lines(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return ``doc_id``, the ``text`` with recurring lines removed, and their zero-based indices as ``dropped_lines``.

    Returns one row per input row, including null ids. Duplicate rows, and duplicate lines within a text, count once
    towards document frequency. Blank and non-recurring lines are preserved exactly, and null text stays null. Texts
    may be empty or of any length. Ties between equally frequent template tokens go to the lexicographically greatest.
    Empty input returns no rows, and extra columns are ignored regardless of name.
    """
    cleaned = _clean_documents(documents.select("doc_id", "text"), tree)
    return cleaned.selectExpr(
        "doc_id", "text", "nvl(dropped_lines, array()) AS dropped_lines"
    )


def remove_boilerplate(
    documents: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Clean the text as in ``drop_recurring_lines``, keeping all columns and dropping documents that become blank."""
    all_lines_dropped_expr = (
        r"size(dropped_lines) = regexp_count(row.text, r'[^\x20\x09-\x0D][^\n]*')"
    )
    cleaned = _clean_documents(documents, tree).filter(
        f"dropped_lines IS NULL OR NOT {all_lines_dropped_expr}"
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
