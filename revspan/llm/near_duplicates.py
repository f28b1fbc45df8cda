"""Near-duplicate document clustering that never materialises all pairs within a cluster.

Documents with identical shingle sets are deduplicated, and the rest are bucketed by MinHash LSH. Candidates are then
verified in bounded-size tiles, which skip already connected pairs and return only the edges that merge components.

1. Every document is verified in a single tile with its pivot, the most central document of its buckets. This
   resolves most clusters, however large, in linear work.
2. Buckets that still span several components are compared exhaustively, block against block. Documents that provably
   cannot match anything in a large bucket, such as those that only share boilerplate, are pruned from it first.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from revspan.llm.batches import lengths_to_offsets, rebatch_by_size
from revspan.llm.frames import DOC_ID, TEXT, stored, select_texts, disable_broadcast
from revspan.llm.minhash import MinHash
from revspan.operators.graph import connected_components
from revspan.operators.relational import aggregate, join_lookup, union_all

# Target shingles per block in each pass. A document counts as at least MIN_DOC_WEIGHT, bounding documents per block too.
FIRST_BLOCK_WEIGHT = 32_000
SECOND_BLOCK_WEIGHT = 250_000
MIN_DOC_WEIGHT = 1000
# Buckets of at least this size are pruned of unmatchable members before tiling. Does not affect results.
CROWDED_BUCKET = 64


def _to_list_array(arrays: list[np.ndarray] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, arrays))),
        np.concatenate(arrays).view(np.int64),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = minhash.shingle_hashes(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": list(map(len, shingle_sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                    "buckets": _to_list_array(
                        minhash.buckets(minhash.signatures(shingle_sets))
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of buckets with two or more documents. ``centrality`` is the total size of a document's buckets."""
    members = sketches.selectExpr("doc_id", "n_shingles", "explode(buckets) AS bucket")
    sizes = stored(
        aggregate(members, ["bucket"], "count(*) AS size").filter("size > 1")
    )
    return join_lookup(members, sizes, ["bucket"]).selectExpr(
        "*", "sum(size) OVER (PARTITION BY doc_id) AS centrality"
    )


def _link_tile_candidates(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify each tile's candidate pairs and return an edge from every merged ``label`` to its component's minimum.

    A tile is a pair of blocks ``x`` and ``y`` of a ``neighbourhood``. Rows flagged ``leads`` are compared first and,
    if the blocks differ, only against unflagged rows.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending")])
        tile_texts = tile["text"].combine_chunks()
        initial_labels = tile["label"].to_numpy()
        signatures = minhash.signatures(minhash.shingle_hashes(tile_texts))
        buckets = minhash.buckets(signatures)
        labels = initial_labels.copy()
        get_shingles = cache(lambda row: minhash.shingles(tile_texts[row].as_py()))
        block_boundary = (
            0 if tile["x"][0] == tile["y"][0] else int(tile["leads"].to_numpy().sum())
        )
        for row in range(block_boundary or len(tile) - 1):
            other_rows = np.flatnonzero(labels != labels[row])
            other_rows = other_rows[other_rows >= max(block_boundary, row + 1)]
            candidates = other_rows[(buckets[other_rows] == buckets[row]).any(axis=1)]
            for candidate in minhash.survivors(signatures, row, candidates).tolist():
                min_label, max_label = sorted((labels[row], labels[candidate]))
                if min_label != max_label and minhash.is_link(
                    get_shingles(row), get_shingles(candidate)
                ):
                    labels[labels == max_label] = min_label
        return pa.table({"doc_id": initial_labels, "label": labels}).filter(
            initial_labels != labels
        )

    tiles = join_lookup(assignments, texts, ["doc_id"]).groupBy(
        "neighbourhood", "x", "y"
    )
    return tiles.applyInArrow(link_tile, "doc_id BIGINT, label BIGINT")


def _block_count_expr(block_weight: int, condition: str = "true") -> str:
    return f"ceil(sum(IF({condition}, greatest(n_shingles, {MIN_DOC_WEIGHT}), 0)) / {block_weight})"


def _assign_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Block documents by pivot (the most central document of their buckets), replicating the pivot to all its blocks."""
    pivots = aggregate(members, ["bucket"], "max(struct(centrality, doc_id)) AS pivot")
    agg_exprs = ("max(pivot).doc_id AS neighbourhood", "max(n_shingles) AS n_shingles")
    doc_pivots = stored(
        aggregate(join_lookup(members, pivots, ["bucket"]), ["doc_id"], *agg_exprs)
    )
    block_counts = aggregate(
        doc_pivots,
        ["neighbourhood"],
        f"{_block_count_expr(FIRST_BLOCK_WEIGHT)} AS blocks",
    )
    assignments = join_lookup(doc_pivots, block_counts, ["neighbourhood"]).selectExpr(
        "neighbourhood",
        "pmod(xxhash64(doc_id), blocks) AS x",
        "explode(array(doc_id, neighbourhood)) AS label",
    )
    return assignments.distinct().selectExpr(
        "*", "x AS y", "label AS doc_id", "label = neighbourhood AS leads"
    )


def _find_unresolved_members(members: DataFrame, agg_expr: str) -> DataFrame:
    """Return members of buckets that span several components, each with ``agg_expr`` computed over its bucket."""
    buckets = aggregate(
        members, ["bucket"], agg_expr, "min(label) < max(label) AS is_open"
    ).filter("is_open")
    return join_lookup(members, buckets.drop("is_open"), ["bucket"])


def _prune_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prune documents from large buckets if too many of their shingles occur in no other large-bucket document.

    A match at threshold t requires (1 + t) * overlap >= t * (sum of both sizes), and no candidate has fewer
    shingles than the bucket's ``smallest``.
    """
    large_buckets = members.filter(f"size >= {CROWDED_BUCKET}")
    if large_buckets.isEmpty():
        return members

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            shingle_sets = _to_list_array(minhash.shingle_hashes(batch["text"]))
            hashes, first_idx, counts = np.unique(
                shingle_sets.values.to_numpy(), return_index=True, return_counts=True
            )
            first_owners = batch["owner"].take(
                shingle_sets.value_parent_indices().take(first_idx)
            )
            yield pa.record_batch({"hash": hashes, "owner": first_owners, "n": counts})

    candidates = stored(
        texts.join(large_buckets, "doc_id", "left_semi").selectExpr(
            "*", "xxhash64(doc_id, text) AS owner"
        )
    )
    shingle_counts = candidates.mapInArrow(
        count_shingles, "hash BIGINT, owner BIGINT, n BIGINT"
    )
    singletons = aggregate(
        shingle_counts, ["hash"], "min(owner) AS owner", "sum(n) AS n"
    ).filter("n = 1")
    singleton_counts = candidates.join(
        aggregate(singletons, ["owner"], "count(*) AS n_lone"), "owner", "left"
    )
    per_document = aggregate(
        singleton_counts, ["doc_id"], "min(nvl(n_lone, 0)) AS n_lone"
    )
    t = minhash.threshold_percent
    min_match_size = f"greatest(smallest, {t} * n_shingles DIV 100)"
    can_match = (
        f"{100 + t} * (n_shingles - n_lone) >= {t} * (n_shingles + {min_match_size})"
    )
    return stored(
        join_lookup(members, per_document, ["doc_id"], "left").filter(
            f"size < {CROWDED_BUCKET} OR {can_match}"
        )
    )


def _assign_second_pass_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that any two documents from different components that share a bucket also share a tile.

    Buckets with the same central component form one neighbourhood. Documents outside that component fill the first
    blocks, which are paired with every block. Those inside it fill the rest, which need not be paired with each other.
    """
    unresolved = _find_unresolved_members(
        members, "max(struct(centrality, label)).label AS neighbourhood"
    )
    unresolved = stored(
        unresolved.selectExpr(
            "neighbourhood", "doc_id", "label", "n_shingles"
        ).distinct()
    )
    is_inner = "label = neighbourhood"
    block_counts = aggregate(
        unresolved,
        ["neighbourhood"],
        f"{_block_count_expr(SECOND_BLOCK_WEIGHT, f'NOT {is_inner}')} AS n_outer",
        f"{_block_count_expr(SECOND_BLOCK_WEIGHT, is_inner)} AS n_inner",
    )
    own_block = f"IF({is_inner}, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer)) AS own"
    paired_blocks = (
        f"explode(sequence(0, n_outer + IF({is_inner}, 0, n_inner) - 1)) AS other"
    )
    assignments = join_lookup(unresolved, block_counts, ["neighbourhood"]).selectExpr(
        "*", own_block, paired_blocks
    )
    tile_exprs = ("least(own, other) AS x", "greatest(own, other) AS y")
    return assignments.selectExpr(
        "neighbourhood", *tile_exprs, "doc_id", "label", "own < other AS leads"
    )


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum connected id) and ``kept`` for each document.

    Returns one row per input row. A text that is null or has no words matches nothing, the similarity threshold is
    inclusive, and texts may have any length. Rows that share an id are treated as one document, linked to whatever
    any of them matches. A row with a null id matches nothing, has no component and is kept.
    Empty input returns no rows, and extra columns are ignored regardless of their names.
    """
    texts = select_texts(documents)
    sketches = stored(_compute_sketches(texts, minhash))
    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    dedup_exprs = (
        "min(doc_id) AS doc_id",
        "first(n_shingles) AS n_shingles",
        "first(buckets) AS buckets",
    )
    deduped = stored(aggregate(eligible, ["digest"], *dedup_exprs))
    exact_edges = join_lookup(
        eligible, deduped.selectExpr("digest", "doc_id AS label"), ["digest"]
    ).select("doc_id", "label")

    members = stored(_find_shared_buckets(deduped))
    texts = stored(
        join_lookup(
            texts,
            disable_broadcast(members.select("doc_id").distinct()),
            ["doc_id"],
            "left_semi",
        ).distinct()
    )
    clusters = connected_components(
        _link_tile_candidates(_assign_first_pass_tiles(members), texts, minhash)
    ).toDF("doc_id", "label")
    edges = [exact_edges, clusters]

    labelled = join_lookup(members, clusters, ["doc_id"], "left").selectExpr(
        "* EXCEPT (label)", "nvl(label, doc_id) AS label"
    )
    unresolved = stored(
        _find_unresolved_members(labelled, "min(n_shingles) AS smallest")
    )
    if not unresolved.isEmpty():
        edges.append(
            _link_tile_candidates(
                _assign_second_pass_tiles(
                    _prune_candidates(unresolved, texts, minhash)
                ),
                texts,
                minhash,
            )
        )

    components = connected_components(union_all(edges)).toDF("doc_id", "component")
    return join_lookup(sketches, components, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as ``kept``, with all columns unchanged.

    If several rows share a kept id, only one with the lexicographically smallest text is retained.
    """
    results = find_near_duplicates(documents, minhash).filter("doc_id IS NOT NULL")
    per_id = aggregate(
        results, ["doc_id"], "bool_and(kept) AS kept", "count(*) AS n_rows"
    )
    ids_to_dedup = stored(per_id.filter("NOT kept OR n_rows > 1"))
    rows = documents.selectExpr(DOC_ID, f"{TEXT} AS text", "struct(*) AS row")
    deduped = join_lookup(
        rows, disable_broadcast(ids_to_dedup), ["doc_id"], "left_anti"
    ).select("row")
    if not (repeated_ids := ids_to_dedup.filter("kept")).isEmpty():
        first_rows = aggregate(
            join_lookup(rows, repeated_ids, ["doc_id"], "left_semi"),
            ["doc_id"],
            "min_by(row, text) AS row",
        )
        deduped = deduped.union(first_rows.select("row"))
    return deduped.select("row.*")
