"""Test boilerplate removal on synthetic documents and against a pure Python reference implementation."""

import random
import re
from collections import defaultdict

import pytest

from revspan.llm import line_templates
from revspan.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    remove_boilerplate,
)
from revspan.llm.queries import boilerplate_removal
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    index_by_doc_id,
    documents,
    generate_text,
    words_of,
)


def reference_repeated_lines(texts: dict[int, str]) -> set[tuple[int, int]]:
    def get_shingles(doc_id: int) -> set[tuple]:
        words = texts[doc_id].encode().lower().split()
        return {(*words[i : i + 5],) for i in range(len(words) - 4)}

    first_doc_ids, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        for line_no, words in enumerate(map(words_of, text.split("\n"))):
            if (
                len(words) > 50
                and (first_doc_id := first_doc_ids.setdefault(tuple(words), doc_id))
                != doc_id
            ):
                shingles = get_shingles(doc_id)
                first_shingles = get_shingles(first_doc_id)
                if len(shingles & first_shingles) < 0.75 * len(
                    shingles | first_shingles
                ):
                    repeated.add((doc_id, line_no))
    return repeated


def reference_dropped_lines(texts: dict[int, str]) -> dict[int, list[int]]:
    leaves = defaultdict(lambda: defaultdict(list))
    for doc_id, text in texts.items():
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search("[0-9@]|://", word) else word
                for word in words_of(line)
            ]
            if pattern := tuple(
                masked if 2 * masked.count("<*>") <= len(masked) else words_of(line)
            ):
                leaves[len(pattern), pattern[:2]][pattern].append((doc_id, line_no))
    templates = defaultdict(list)
    for leaf, patterns in leaves.items():
        modes = [
            max((column.count(token), token) for token in set(column))[1]
            for column in zip(*patterns, strict=True)
        ]
        for pattern, locations in patterns.items():
            min_constants = max(len(pattern) // 2 + 1, 4)
            support = [
                sum(other[i] == token for other in patterns)
                for i, token in enumerate(pattern)
            ]
            support_level = min(sorted(support)[-min_constants:])
            constants = [
                token if 2 * n > support_level else None
                for token, n in zip(pattern, support, strict=True)
            ]
            template = tuple(
                token or mode for token, mode in zip(constants, modes, strict=True)
            )
            can_generalise = (
                sum(token not in (None, "<*>") for token in constants) >= min_constants
            )
            templates[leaf, template if can_generalise else pattern] += locations
    recurring = {
        location
        for locations in templates.values()
        if len(dict(locations)) >= 5
        for location in locations
    }
    dropped = sorted(recurring | reference_repeated_lines(texts))
    return {
        key: [line_no for doc_id, line_no in dropped if doc_id == key] for key in texts
    }


def test_drops_template_lines_and_preserves_other_content(spark):
    def make_content(number: int) -> list[str]:
        return [
            f"  {generate_text(number, 30)}\r",
            "",
            f"{number} {number + 1} total",
            f"Of the {generate_text(-number, 1, 'bb')}",
        ]

    def make_boilerplate(number: int) -> list[str]:
        name, topic, day = generate_text(f"fields {number}", 3).split()
        return [
            f"Posted by {name} in {topic} on {day}",
            f"Page {number} of 9",
            f"Write to {name}@example.com or see https://example.com/{topic}",
            "Sign up for our free weekly letter".replace(
                ["for", "our", "free", "weekly", "?"][number - 1], "slip"
            ),
            " Accept \t all cookies" if number % 2 else "Accept all cookies\r",
        ]

    boilerplate_rows = [
        (
            n,
            "\n".join(
                [*make_boilerplate(n)[:2], *make_content(n), *make_boilerplate(n)[2:]]
            ),
        )
        for n in range(1, 6)
    ]
    rare_rows = [(10 + n, "in four documents only\n" * 9) for n in range(4)]
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS, 20), *[(30, "one row six times")] * 6]
    long_rows = [(None, "Page 1 of 2\nno id"), (40, "Page 1 of 2\n" * 30_000 + "end")]
    actual = drop_recurring_lines(
        documents(spark, [*boilerplate_rows, *rare_rows, *edge_case_rows, *long_rows])
    ).collect()
    expected = [(n, "\n".join(make_content(n)), [0, 1, 6, 7, 8]) for n in range(1, 6)]
    expected += [(*row, []) for row in rare_rows + edge_case_rows]
    expected += [(None, "no id", [0]), (40, "end", list(range(30_000)))]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("crowded_from", [0, line_templates.CROWDED_LEAF_TOKENS])
def test_single_task_and_distributed_leaves_match_reference(
    spark, monkeypatch, crowded_from
):
    monkeypatch.setattr(line_templates, "CROWDED_LEAF_TOKENS", crowded_from)
    rng = random.Random(6)
    tokens = ["the"] * 6 + ["of", "of", "and", "7", *generate_text(1, 8).split()]
    lines = [" ".join(rng.choices(tokens, k=rng.randint(4, 7))) for _ in range(3000)]
    texts = {doc_id: "\n".join(lines[doc_id::150]) for doc_id in range(150)}
    expected = reference_dropped_lines(texts)
    assert 50 < sum(map(len, expected.values())) < 1500
    actual = drop_recurring_lines(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.dropped_lines for row in actual} == expected


def test_keep_first_retains_first_copy_and_drops_emptied_documents(spark):
    article = f"{generate_text(1, 20)}\n\n{generate_text(2, 20)}"
    rows = [
        *((doc_id, article) for doc_id in range(3, 9)),
        (9, f"{article}\nand more"),
        (10, None),
        (11, " "),
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows), TemplateTree(keep_first=True)
    )
    assert {
        doc_id: row.text for doc_id, row in index_by_doc_id(cleaned_df).items()
    } == {3: article, 9: "\nand more", 10: None, 11: " "}
    assert_extra_columns_preserved(cleaned_df)


@pytest.mark.parametrize("keep_first", [False, True])
def test_keeps_long_passage_only_in_first_document_and_its_near_duplicates(
    spark, keep_first
):
    passage = generate_text("passage", 51)
    other = generate_text("other", 60)
    short = generate_text("short", 50)
    body = generate_text("body", 300)
    rows = [
        *[(1, f"{body}\n{passage}\n{short}")] * 2,
        (2, f"{body} and more\n{passage}\n{short}"),
        (3, f"{short}\n{generate_text(3, 200)}\n {passage.replace(' ', '  ')}\r"),
        (None, f"{other}\n{generate_text(4, 200)}"),
        (5, f"{generate_text(5, 200)}\n{other}"),
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 200)}\n{generate_text('figure', 60)} {doc_id}",
            )
            for doc_id in (6, 7)
        ),
    ]
    actual = index_by_doc_id(
        drop_recurring_lines(
            documents(spark, rows), TemplateTree(keep_first=keep_first)
        )
    )
    assert {
        doc_id: row.dropped_lines for doc_id, row in actual.items() if row.dropped_lines
    } == {3: [2], None: [0]}
    assert actual[3].text == f"{short}\n{generate_text(3, 200)}"


def test_empty_input(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir, sample):
    expected = reference_dropped_lines(
        {doc_id: row["text"] for doc_id, row in sample.items()}
    )
    assert any(expected.values())
    assert {
        row.doc_id: row.dropped_lines
        for row in boilerplate_removal(spark, sample_dir).collect()
    } == expected
