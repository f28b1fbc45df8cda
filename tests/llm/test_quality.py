"""Test quality counts against reference SQL, quartile sketch accuracy, and per-source thresholds."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from revspan.llm.quality import (
    BASE_COUNTS_SQL,
    evaluate_quality,
    filter_by_quality,
    quartiles,
    build_ratio_sketches,
    compute_text_signals,
)
from revspan.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    index_by_doc_id,
    documents,
    generate_text,
)


def reference_counts(table):
    with duckdb.connect() as connection:
        return (
            connection.register("documents", table)
            .sql(BASE_COUNTS_SQL)
            .to_arrow_table()
        )


def generate_markup(seed: int) -> str:
    return " ".join(f"<{word}>" for word in generate_text(seed, 120).split())


def test_edge_case_counts_match_reference_sql(spark):
    rng = random.Random(7)
    repetitive_texts = [
        " ".join(rng.choices(["a", "b", "#", "\n", "\r\n"], k=rng.randrange(60)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a " * 5,
        "a " * 6,
        f"a b c d e {generate_text(1, 40)} a b c d e",
        generate_text(2, 20_000) * 2,
    ]
    df = documents(spark, enumerate(texts))
    expected = reference_counts(df.select("doc_id", "text").toArrow())
    assert_same_rows(evaluate_quality(df).drop("kept", "broken_rules"), expected)


def test_thresholds_depend_on_language_and_source(spark):
    rows = [
        *((doc_id, generate_text(doc_id, 120), "aa", "news") for doc_id in range(200)),
        *(
            (doc_id, generate_markup(doc_id), "aa", "code")
            for doc_id in range(200, 240)
        ),
        *((doc_id, generate_markup(doc_id), None, None) for doc_id in range(240, 280)),
        (300, generate_markup(300), "aa", "news"),
        (301, generate_markup(301), "aa", "rare source"),
        (302, generate_text(302, 120), "rare language", None),
        (
            303,
            generate_text(303, 600)
            .replace("a ", "")
            .replace("i ", "")
            .replace("o ", ""),
            "aa",
            "news",
        ),
    ]
    verdicts = index_by_doc_id(evaluate_quality(documents(spark, rows)))
    rejected = {
        doc_id: row.broken_rules for doc_id, row in verdicts.items() if not row.kept
    }
    assert rejected == {
        300: ["word_length", "symbols"],
        301: ["word_length", "symbols"],
        303: ["word_length"],
    }


def test_merged_sketches_match_full_dataset_quartiles(spark):
    symbol_counts = [number**2 % 500 + 1 for number in range(200)]
    signals_df = compute_text_signals(
        documents(
            spark,
            [(doc_id, "#" * n + " a b c") for doc_id, n in enumerate(symbol_counts)],
        )
    )
    partial_sketches_df = build_ratio_sketches(signals_df.filter("doc_id < 70")).union(
        build_ratio_sketches(signals_df.filter("doc_id >= 70"))
    )
    merged = quartiles(partial_sketches_df, ["lang"]).first()
    assert merged == quartiles(build_ratio_sketches(signals_df), ["lang"]).first()
    exact = np.quantile(symbol_counts, [0.25, 0.75], method="inverted_cdf") / 4
    assert tuple(merged.quartiles["symbols"]) == pytest.approx(exact, rel=0.01)


def test_historical_sketches_set_thresholds_for_small_batch(spark):
    historical_sketches_df = build_ratio_sketches(
        compute_text_signals(
            documents(
                spark, [(doc_id, generate_text(doc_id, 120)) for doc_id in range(40)]
            )
        )
    )
    assert (
        not evaluate_quality(
            documents(spark, [(1, generate_markup(1))]), earlier=historical_sketches_df
        )
        .first()
        .kept
    )


def test_filters_per_row_regardless_of_doc_id(spark):
    valid_text = generate_text(1, 50)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (1, "short"),
        (None, valid_text, None, None),
        (None, None),
        (2, ""),
    ]
    filtered_df = filter_by_quality(documents(spark, rows))
    assert sorted((row.doc_id or 0, row.text) for row in filtered_df.collect()) == [
        (0, valid_text),
        (1, valid_text),
        (1, valid_text),
    ]
    assert_extra_columns_preserved(filtered_df)


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_sample_verdicts_match_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    expected = reference_counts(pq.read_table(f"{sample_dir}/documents.parquet"))
    assert_same_rows(verdicts_df.drop("kept", "broken_rules"), expected)
    base_passed = index_by_doc_id(verdicts_df.filter("NOT base_failed"))
    labels = [
        row
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
        if row["doc_id"] in base_passed
    ]
    assert (
        np.mean([base_passed[row["doc_id"]].kept == row["quality"] for row in labels])
        >= 0.98
    )
