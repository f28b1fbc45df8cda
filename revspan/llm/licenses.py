"""Licence detection by sentence matching, based on German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files". Requires no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from revspan.llm.batches import rebatch_by_size
from revspan.llm.frames import select_texts
from revspan.llm.license_rules import (
    CATEGORIES,
    KEYWORD_PATTERN,
    GRANT_PATTERN,
    ALL_RIGHTS_RESERVED_RULE,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# A sentence ends at terminal punctuation or a blank line. A single newline may just be line wrapping.
SENTENCE_END = re.compile(r"""(?<!\b[vV])[.!?]["')\]]?(?=\s|$)|\n[ \t\r#*/;-]*\n""")
SEPARATORS = re.compile(r"(?:[^\w.]|_|(?<!\d)\.|\.(?!\d))+")
HAS_KEYWORD = re.compile(KEYWORD_PATTERN, re.IGNORECASE)
HAS_LETTER = re.compile(r"[^\W\d_]")
PATTERNS = {
    identifier: re.compile(rf"\b{pattern}\b")
    for identifier, pattern in SENTENCE_PATTERNS.items()
}
# Most patterns share the grant prefix, so a single search can rule all of those out.
HAS_GRANT = re.compile(GRANT_PATTERN)
CLAUSE_PATTERNS = {
    name: pattern
    for name, pattern in PATTERNS.items()
    if not SENTENCE_PATTERNS[name].startswith(GRANT_PATTERN)
}

_FINDING_TYPE = pa.struct(
    {"license": pa.string(), "start": pa.int64(), "stop": pa.int64()}
)
SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "license": pa.string(),
        "category": pa.string(),
        "findings": pa.list_(_FINDING_TYPE),
        "sentence_ids": pa.list_(pa.string()),
    }
)


class SentenceMatch(NamedTuple):
    """A matched sentence, with its index among all sentences in the text and its span in code points."""

    identifier: str
    number: int
    start: int
    stop: int


def _find_known_sentences(text: str) -> Iterator[SentenceMatch]:
    start = sentence_no = 0
    for stop in chain(
        (boundary.end() for boundary in SENTENCE_END.finditer(text)), [len(text)]
    ):
        sentence = text[start:stop].lstrip()
        if HAS_KEYWORD.search(sentence):
            normalised = (
                SEPARATORS.sub(" ", sentence.lower())
                .strip()
                .replace("licenc", "licens")
            )
            patterns = PATTERNS if HAS_GRANT.search(normalised) else CLAUSE_PATTERNS
            matches = [
                (match.end(), name)
                for name, pattern in patterns.items()
                if (match := pattern.search(normalised))
            ]
            yield from (
                SentenceMatch(name, sentence_no, stop - len(sentence), stop)
                for _, name in sorted(matches)
            )
        start, sentence_no = stop, sentence_no + bool(HAS_LETTER.search(sentence))


def _match_rule_at(
    rule: LicenseRule,
    sentences: list[SentenceMatch],
    start_index: int,
    consumed: set[int],
    max_gap: int,
) -> list[int] | None:
    """Return the indices of the rule's sentences if they occur in order from ``start_index``, otherwise ``None``."""
    indices = [start_index]
    for index in range(start_index + 1, len(sentences)):
        if (
            len(indices) == len(rule.sentences)
            or sentences[index].number - sentences[indices[-1]].number > max_gap + 1
        ):
            break
        if (
            index not in consumed
            and sentences[index].identifier == rule.sentences[len(indices)]
        ):
            indices.append(index)
    return indices if len(indices) == len(rule.sentences) else None


def _find_rule_matches(
    rules: tuple[LicenseRule, ...], sentences: list[SentenceMatch], max_gap: int
) -> list[tuple[int, int, LicenseRule]]:
    matches, consumed = [], set()
    for rule in rules:
        for start_index, sentence in enumerate(sentences):
            is_rule_start = (
                sentence.identifier == rule.sentences[0] and start_index not in consumed
            )
            if is_rule_start and (
                indices := _match_rule_at(
                    rule, sentences, start_index, consumed, max_gap
                )
            ):
                consumed.update(indices)
                matches.append((sentence.start, sentences[indices[-1]].stop, rule))
    return sorted(matches)


def _scan(text: str, max_gap: int) -> dict:
    sentences = list(_find_known_sentences(text))
    matches = _find_rule_matches(RULES, sentences, max_gap) or _find_rule_matches(
        (ALL_RIGHTS_RESERVED_RULE,), sentences, max_gap
    )
    strictest = max(
        (rule for _, _, rule in matches),
        key=lambda rule: CATEGORIES.index(rule.category),
        default=None,
    )
    return {
        "license": strictest and strictest.license,
        "category": strictest and strictest.category,
        "findings": [
            {"license": rule.license, "start": start, "stop": stop}
            for start, stop, rule in matches
        ],
        "sentence_ids": [sentence.identifier for sentence in sentences],
    }


def scan_licenses(documents: DataFrame, max_gap: int = 2) -> DataFrame:
    """Return each text's most restrictive ``license``, its ``category``, all ``findings`` and matched ``sentence_ids``.

    Up to ``max_gap`` other sentences may separate consecutive sentences of a rule. Finding spans are in code points,
    and ties in restrictiveness go to the first finding. Matched sentences that satisfy no rule merit manual review.
    Returns one row per input row, including duplicates and null ids. Licence and category are null when there are
    no findings, e.g. for null or empty text. The full text is scanned regardless of length.
    Empty input returns no rows, and extra columns are ignored regardless of name.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_result = _scan("", max_gap)
        for batch in rebatch_by_size(batches):
            candidates = pc.if_else(
                pc.match_substring_regex(
                    batch["text"], KEYWORD_PATTERN, ignore_case=True
                ),
                batch["text"],
                None,
            )
            results = [
                _scan(text, max_gap) if text else empty_result
                for text in candidates.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, SCAN_SCHEMA).set_column(
                0, "doc_id", batch["doc_id"]
            )

    return select_texts(documents).mapInArrow(
        scan_batches, from_arrow_schema(SCAN_SCHEMA)
    )
