"""Tests that compare fingerprints with the full sets of shingle hashes."""

import pytest
from pyspark.sql import functions as F

from revspan.llm import fingerprints
from revspan.llm.fingerprints import compare_versions, fingerprint_documents
from revspan.sources.inputs import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    words_of,
)


def test_keeps_exactly_the_hashes_below_sampling_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a b c d e a b c d e", generate_text(1, 50_000)]),
        (3, "one"),
        (None, " ONE\n"),
    ]
    full, sampled = (
        fingerprint_documents(documents(spark, rows), fraction).collect()
        for fraction in (1, 1 / 8)
    )
    for (doc_id, text), full_row, sampled_row in zip(rows, full, sampled, strict=True):
        words = words_of(text and text.lower())
        assert len(full_row.fingerprint) == len(
            {(*words[i : i + 5],) for i in range(max(len(words) - 4, bool(words)))}
        )
        assert tuple(sampled_row) == (
            doc_id,
            sorted(value for value in full_row.fingerprint if value < 2**60),
        )
    assert full[3].fingerprint == full[-1].fingerprint


def test_containment_between_texts_of_very_different_lengths(spark):
    passage = generate_text("passage", 800)
    book = generate_text("book", 60_000)
    half = passage[: len(passage) // 2]
    pairs = [
        (passage, f"{book} {passage}"),
        (passage, f"{book} {half}"),
        (passage, book),
        (None, ""),
        (None, book),
    ]
    df = create_small_dataframe(spark, pairs, "quote STRING, work STRING").withColumn(
        "work_containment", F.lit("extra")
    )
    result = [
        row.work_containment for row in compare_versions(df, "quote", "work").collect()
    ]
    assert result == [1, pytest.approx(0.5, abs=0.15), 0, 1, 0]


def test_distinguishes_short_texts_with_no_sampled_hashes(spark):
    texts = [generate_text(seed, 3 + seed % 9) for seed in range(60)]
    versions = [(text, text.upper(), texts[i - 1]) for i, text in enumerate(texts)]
    df = create_small_dataframe(
        spark, versions, "text STRING, same STRING, other STRING"
    )
    df = df.withColumn("plain", fingerprints.fingerprint(F.col("text")))
    result = compare_versions(df, "text", "same", "other").collect()
    assert 20 < sum(not row.plain for row in result) < 60
    assert {(row.same_containment, row.other_containment) for row in result} == {(1, 0)}
    assert len({tuple(row.text_fingerprint) for row in result}) == len(texts)
    assert all(row.text_fingerprint == row.plain for row in result if row.plain)


def test_short_text_containment_uses_all_shingles(spark):
    texts = [generate_text(seed, 30) for seed in range(200)]
    book = generate_text("book", 1000)
    versions = [
        (
            text,
            " ".join([*text.split()[:15], generate_text(text, 15, "bb")]),
            f"{book} {text}",
        )
        for text in texts
    ]
    df = create_small_dataframe(
        spark, versions, "text STRING, half STRING, quoting STRING"
    )
    result = compare_versions(df, "text", "half", "quoting").collect()
    assert {(row.half_containment, row.quoting_containment) for row in result} == {
        (11 / 26, 1)
    }


def test_merged_fingerprints_contain_their_inputs(spark):
    texts = [generate_text(seed, 500) for seed in range(3)]
    sketches = fingerprint_documents(
        documents(spark, [*enumerate([*texts, None]), (0, texts[0])])
    )
    collection = fingerprints.merge_collection(sketches.where("doc_id < 2"))
    merged = fingerprints.merge_fingerprints(
        *(fingerprints.fingerprint(F.lit(text)) for text in texts[:2])
    )
    assert (
        sorted(row.hash for row in collection.collect())
        == spark.range(1).select(merged).first()[0]
    )
    result = index_by_doc_id(
        fingerprints.compute_collection_containment(sketches, collection)
    )
    assert [result[doc_id].containment for doc_id in range(4)] == [1, 1, 0, 0]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    fingerprint_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
