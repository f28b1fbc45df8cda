"""Test near-duplicate clusters against a brute-force comparison and verify the MinHash false negative bound."""

import math
import random
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from revspan.llm import near_duplicates as module
from revspan.llm.minhash import MinHash
from revspan.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from revspan.llm.queries import near_duplicate_groups
from revspan.sources.inputs import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    words_of,
)


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = words_of(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 75 * len(
            shingles[left] | shingles[right]
        ):
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_match_brute_force_when_buckets_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "FIRST_BLOCK_WEIGHT", module.MIN_DOC_WEIGHT)
    monkeypatch.setattr(module, "SECOND_BLOCK_WEIGHT", 8 * module.MIN_DOC_WEIGHT)
    monkeypatch.setattr(module, "CROWDED_BUCKET", 4)
    rng = random.Random(4)
    long_text = generate_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two Words", "two\twords ", "two words more", "ÉCOLE", "école"),
        *(
            make_numbered_words("on", 0, 34),
            make_numbered_words("on", 0, 44),
            make_numbered_words("below", 0, 34),
            make_numbered_words("below", 0, 45),
        ),
        *(
            make_numbered_words("chain", start, start + 104)
            for start in range(0, 300, 12)
        ),
        *(
            apply_random_edits(generate_text("hot", 150), rng, rng.randrange(7))
            for _ in range(120)
        ),
        *(
            f"{generate_text('boilerplate', 60)} {generate_text(seed, rng.randrange(6, 40))}"
            for seed in range(80)
        ),
        *(long_text, apply_random_edits(long_text, rng, 100)),
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(documents(spark, enumerate(texts))).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(dict(enumerate(texts)))


def test_sample_clusters_match_brute_force(spark, sample_dir, sample):
    expected = brute_force_clusters(
        {doc_id: row["text"] for doc_id, row in sample.items()}
    )
    assert sum(not is_kept for *_, is_kept in expected) > 10
    assert (
        sorted(map(tuple, near_duplicate_groups(spark, sample_dir).collect()))
        == expected
    )


def test_deduplicates_repeated_rows_and_ids_but_keeps_null_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (4, c),
        (None, c),
        (None, c),
        (5, None),
        (6, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted((row.doc_id or 0) for row in deduplicated_df.collect()) == [
        0,
        0,
        1,
        4,
        5,
        6,
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_prunes_candidates_sharing_only_boilerplate_from_large_bucket(spark):
    texts = [
        f"{make_numbered_words('shared', 0, 60)} {make_numbered_words(f'own{doc_id}-', 0, 5 if doc_id < 2 else 25)}"
        for doc_id in range(70)
    ]
    members_df = create_small_dataframe(
        spark,
        [(doc_id, len(text.split()) - 4, 70, 61) for doc_id, text in enumerate(texts)],
        "doc_id BIGINT, n_shingles BIGINT, size BIGINT, smallest BIGINT",
    )
    candidates_df = module._prune_candidates(
        members_df,
        documents(spark, enumerate(texts)).select("doc_id", "text"),
        MinHash(),
    )
    assert sorted(row.doc_id for row in candidates_df.collect()) == [0, 1]


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(threshold_percent=90, miss_probability=0.01)]
)
def test_false_negative_rate_at_threshold_is_within_configured_bound(minhash):
    similarity = minhash.threshold_percent / 100
    match_pmf, n_compared = np.ones(1), 0
    for stop, min_matches in minhash.least_matches.items():
        n, n_compared = stop - n_compared, stop
        batch_pmf = [
            math.comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
            for m in range(n + 1)
        ]
        match_pmf = np.convolve(match_pmf, batch_pmf)
        match_pmf[:min_matches] = 0
    lsh_miss_probability = (1 - similarity**minhash.band_hashes) ** minhash.bands
    assert 0 < lsh_miss_probability + 1 - match_pmf.sum() <= minhash.miss_probability


def test_signature_agreement_is_binomial_and_prunes_dissimilar_candidates():
    minhash = MinHash()
    texts = [
        make_numbered_words(f"pair{pair}-", 0, size)
        for pair in range(400)
        for size in (84, 64, 36)
    ]
    signatures = minhash.signatures(minhash.shingle_hashes(pa.array(texts)))
    agreement = (signatures[0::3] == signatures[1::3]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.005)
    assert agreement.var() == pytest.approx(0.75 * 0.25 / signatures.shape[1], rel=0.25)
    for row in range(0, len(texts), 3):
        assert minhash.survivors(
            signatures, row, np.array([row + 1, row + 2])
        ).tolist() == [row + 1]
