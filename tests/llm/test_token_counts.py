"""Test token counts against the tokenizer libraries and verify that caching avoids re-encoding."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revspan.llm import token_counts
from revspan.llm.batches import ROW_BYTES, rebatch_by_size
from revspan.llm.queries import token_counts as token_count_report
from revspan.llm.vocabularies import shipped_encoder, resolve_tokenizer_file
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_file("piece_bpe_32k.model")


def test_edge_case_counts_match_sentencepiece(spark, model, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (3, "one"),
        (3, "same id"),
        (None, "no id"),
    ]
    actual = token_counts.count_tokens(
        documents(spark, rows), model, tmp_path
    ).collect()
    encode = SentencePieceProcessor(model_file=str(model)).encode
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")), False)
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, model, tmp_path, monkeypatch
):
    n_encoded = spark.sparkContext.accumulator(0)
    encoder_factory = shipped_encoder(spark, model)

    def encode_and_count(texts):
        n_encoded.add(len(texts))
        return encoder_factory()(texts)

    def get_cache_hits(texts):
        counts_df = token_counts.count_tokens(
            documents(spark, enumerate(texts)), model, tmp_path
        )
        return [row.cache_hit for row in sorted(counts_df.collect())]

    monkeypatch.setattr(
        token_counts, "shipped_encoder", lambda *_: lambda: encode_and_count
    )
    assert (get_cache_hits(["copy"] * 30 + ["other"]), n_encoded.value) == (
        [False] * 31,
        2,
    )
    assert (get_cache_hits(["copy", "new"]), n_encoded.value) == ([True, False], 3)
    assert (get_cache_hits(["new", "other"]), n_encoded.value) == ([True, True], 3)
    assert pq.read_table(tmp_path).num_rows == 3


def test_cache_is_keyed_by_tokenizer_and_normalised_text(spark, model, tmp_path):
    token_counts.count_tokens(documents(spark, [(1, "some words")]), model, tmp_path)
    uppercase_df = documents(spark, [(1, "SOME WORDS")])
    assert (
        token_counts.count_tokens(uppercase_df, model, tmp_path, normalise=F.lower)
        .first()
        .cache_hit
    )
    other_model = resolve_tokenizer_file("byte_bpe_50k.json")
    assert (
        not token_counts.count_tokens(
            uppercase_df, other_model, tmp_path, normalise=F.lower
        )
        .first()
        .cache_hit
    )


def test_empty_input(spark, model, tmp_path):
    assert (
        token_counts.count_tokens(documents(spark, []), model, tmp_path).collect() == []
    )


def test_sample_report_matches_sentencepiece(spark, model, sample_dir, sample):
    encode = SentencePieceProcessor(model_file=str(model)).encode
    expected_counts = {
        doc_id: len(encode(row["text"])) for doc_id, row in sample.items()
    }
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in token_count_report(spark, sample_dir).collect()
    }
    assert actual == {
        doc_id: (count, count > 4096) for doc_id, count in expected_counts.items()
    }


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_shipped_encoder_matches_library_token_ids(spark, name):
    rng = random.Random(2)
    pieces = [*"ab1é.  \n\t\x00\x01\x1c\x85  　", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(3000)),
    ]
    encode = shipped_encoder(spark, resolve_tokenizer_file(name))()
    reference_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    for batch in (texts, [""], ["a" + " " * 1_100_000 + "b"]):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert encode(pa.array(["skipped", *batch])[1:]).to_pylist() == expected


def test_rebatches_by_size_without_losing_rows():
    texts = ["x" * size for size in (0, 5000, 1, 2, 3, 700, 0, 0, 0, 0, 9)]
    full_batch = pa.record_batch({"text": texts})
    rebatched = rebatch_by_size(
        [full_batch[:1], full_batch[1:1], full_batch[1:4], full_batch[4:]],
        size=4 * ROW_BYTES,
    )
    assert [batch["text"].to_pylist() for batch in rebatched] == [
        texts[:2],
        texts[2:6],
        texts[6:10],
        texts[10:],
    ]
