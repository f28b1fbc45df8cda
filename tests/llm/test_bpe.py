"""Tests that BPE encoding matches tiktoken and that decoding round-trips exactly."""

import random
import sys
from hashlib import sha256
from itertools import batched

import numpy as np
import pytest
import regex
import tiktoken

from revspan.llm import bpe
from revspan.llm.queries import bpe_round_trip
from revspan.llm.vocabularies import SPLIT_PATTERN, resolve_tokenizer_file
from revspan.sources.inputs import create_small_dataframe
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def make_reference_encoder(name: str):
    ranks = bpe.read_ranks(resolve_tokenizer_file(name))
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_cases_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    limit = bpe.MAX_RECURSIVE_WORD_LENGTH
    tied_pairs = [
        letter * size for letter in "a=é " for size in (3, 5, 7, limit, limit + 1)
    ]
    random_texts = ["".join(rng.choices("ab'sé1 \n .漢", k=60)) for _ in range(200)]
    long_texts = [
        "a" * 50_000,
        generate_text(1, 2000).replace(" ", ""),
        generate_text(2, 100_000, "cc"),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *tied_pairs, *random_texts, *long_texts]),
        (3, "one"),
        (None, "no id"),
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, rows), resolve_tokenizer_file(name)),
        resolve_tokenizer_file(name),
    ).collect()
    encode = make_reference_encoder(name)
    assert list(map(tuple, result)) == [
        (doc_id, encode(text), (text or "").encode()) for doc_id, text in rows
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    # A contraction suffix is split into its own word only after a letter or digit.
    characters = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )[::40]
    texts = [
        " ".join(f"a{character}'s" for character in batch)
        for batch in batched(characters, 50)
    ]
    result = bpe.encode(
        documents(spark, enumerate(texts)),
        resolve_tokenizer_file("byte_bpe_50k.tiktoken"),
    )
    assert [row.ids for row in result.collect()] == list(
        map(make_reference_encoder("byte_bpe_50k.tiktoken"), texts)
    )


def test_small_batch_query_and_cache_limits_do_not_change_encoding(spark, monkeypatch):
    monkeypatch.setattr(bpe, "ENCODE_BATCH_BYTES", 1)
    monkeypatch.setattr(bpe, "WORDS_PER_QUERY", 50)
    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 250)
    texts = [
        generate_text(1, 200),
        None,
        "the",
        generate_text(1, 200),
        generate_text(2, 200),
        generate_text(1, 200),
    ]
    result = bpe.encode(
        documents(spark, enumerate(texts)).coalesce(1),
        resolve_tokenizer_file("byte_bpe_50k.tiktoken"),
    )
    assert [row.ids for row in result.collect()] == list(
        map(make_reference_encoder("byte_bpe_50k.tiktoken"), texts)
    )


def test_decode_handles_unknown_and_null_token_ids(spark):
    df = create_small_dataframe(
        spark,
        [(1, np.array([64, 99_999], "<u4").tobytes()), (2, None)],
        "doc_id BIGINT, ids BINARY",
    )
    assert [
        row.decoded
        for row in bpe.decode(
            df, resolve_tokenizer_file("byte_bpe_50k.tiktoken")
        ).collect()
    ] == [None, b""]


def test_handles_empty_input(spark):
    ranks_path = resolve_tokenizer_file("byte_bpe_50k.tiktoken")
    assert (
        bpe.decode(bpe.encode(documents(spark, []), ranks_path), ranks_path).collect()
        == []
    )


def test_sample_digests_match_reference(spark, sample_dir, sample):
    encode = make_reference_encoder("byte_bpe_50k.tiktoken")
    ids = {doc_id: encode(row["text"]) for doc_id, row in sample.items()}
    assert sorted(map(tuple, bpe_round_trip(spark, sample_dir).collect())) == [
        (
            doc_id,
            len(ids[doc_id]) // 4,
            sha256(ids[doc_id]).hexdigest(),
            sha256(sample[doc_id]["text"].encode()).hexdigest(),
        )
        for doc_id in sorted(sample)
    ]
