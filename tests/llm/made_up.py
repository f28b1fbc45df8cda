"""Synthetic test documents. All languages, addresses and notices in them are fictional."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revspan.sources.inputs import create_small_dataframe

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri", "pa", "se", "ko", "la"],
    "bb": ["sch", "ung", "eit", "ver", "öb", "zwi", "pf", "ach", "ür", "gt"],
    "cc": ["да", "ни", "ко", "ру", "сла", "ве", "жи", "мо", "ты", "що"],
}
# Names of the operators' output and intermediate columns, added to every input to test for name collisions.
CONFLICTING_COLUMNS = (
    "ids decoded digest n_tokens kept score lang_pred guess row row_key doc_key label bucket words lines n_words "
    "fingerprint component component_id shape leaf dropped_lines license start length offset kind payload"
).split() + ["odd.name"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "It's  they'll\r\n\r\n  WE'RE 12,345.6 <|endoftext|> <s></s> x\x00 \x01y ",
    "café café   a  b  c\x85 d\x1c e　 　漢字かな \U0001f600\U0001f3fd\n",
]


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = create_small_dataframe(
        spark,
        full_rows,
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def index_by_doc_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def assert_extra_columns_preserved(result: DataFrame) -> None:
    """Assert that the result has exactly the columns of ``documents`` and the conflicting columns are unchanged."""
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {value for row in result.collect() for value in row[5:]} == {"extra"}
