"""Tests for language identification on held-out documents and mixed-language texts of known proportions."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from revspan.llm.languages import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from revspan.llm.queries import language_predictions
from tests.llm.made_up import (
    SYLLABLES,
    assert_extra_columns_preserved,
    index_by_doc_id,
    documents,
    generate_text,
)

TRILINGUAL_TEXT = f"{generate_text(1, 130)} {generate_text(1, 100, 'bb')} {generate_text(1, 70, 'cc')}"


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, generate_text(f"training {seed}", 200, lang), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    return train_language_model(
        documents(
            spark,
            [
                *training_rows,
                (9, "no label", None),
                (9, None, "dd"),
                (None, "123", "ee"),
            ],
        )
    )


def test_training_ignores_rows_without_label_or_letters(model):
    assert model.languages == ["aa", "bb", "cc"]


def test_detects_mixed_languages_and_ignores_single_foreign_word(spark, model):
    main = generate_text(1, 300)
    quoted = generate_text(2, 80, "bb")
    texts = [
        f"{main} {quoted}",
        f"{main} {generate_text(3, 1, 'bb')}",
        TRILINGUAL_TEXT,
        generate_text(4, 2, "cc"),
        f"{main} {quoted * 2000}",
    ]
    result = identify_languages(documents(spark, enumerate(texts)), model).collect()
    assert [" ".join(sorted(dict(row.languages))) for row in result] == [
        "aa bb",
        "aa",
        "aa bb cc",
        "cc",
        "aa bb",
    ]
    assert (result[0].lang_pred, result[4].lang_pred) == ("aa", "bb")
    assert result[0].score == pytest.approx(
        len(main) / len(texts[0].encode()), abs=0.03
    )
    assert all(
        sum(dict(row.languages).values()) == pytest.approx(1, abs=0.001)
        for row in result
    )


def test_handles_texts_without_letters_duplicates_and_null_ids(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 +- ́ \U0001f600"),
        (None, "x"),
        *[(4, generate_text(1, 9, "bb"), None, None)] * 2,
    ]
    result = identify_languages(documents(spark, rows), model).collect()
    assert [tuple(row) for row in result[:3]] == [
        (doc_id, "und", 0, []) for doc_id in (1, 2, 3)
    ]
    assert result[3].lang_pred in model.languages
    assert [row.lang_pred for row in result[4:]] == ["bb", "bb"]


def test_breaks_language_ties_alphabetically(spark):
    same_text_docs = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    result = identify_languages(
        same_text_docs, train_language_model(same_text_docs)
    ).collect()
    assert {(row.lang_pred, row.score) for row in result} == {("yy", 0.5)}


def test_filter_drops_texts_without_dominant_language(spark, model):
    filtered = filter_by_language_score(
        documents(
            spark, enumerate([generate_text(1, 50, "cc"), TRILINGUAL_TEXT, None, "42"])
        ),
        model,
    )
    assert list(index_by_doc_id(filtered)) == [0]
    assert_extra_columns_preserved(filtered)


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "42")])
    assert [
        row.lang_pred for row in identify_languages(docs, empty_model).collect()
    ] == ["und", "und"]
    assert list(index_by_doc_id(filter_by_language_score(docs, empty_model))) == [1]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_training_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(
            documents(spark, [(1, "word", lang) for lang in SYLLABLES]), max_languages=2
        )


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    held_out_ids = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        row | {"lang": "hidden"} if doc_id in held_out_ids else row
        for doc_id, row in sample.items()
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    result = index_by_doc_id(language_predictions(spark, str(tmp_path)))
    assert {doc_id for doc_id, row in result.items() if row.held_out} == held_out_ids
    assert (
        np.mean(
            [
                result[doc_id].lang_pred == sample[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.97
    )
    assert not any("hidden" in dict(row.languages) for row in result.values())
