"""Tests for the scalar helpers and relational operators."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest

from revspan.functions import dates, keys, money, text
from revspan.functions.columns import fill_nulls_with_empty, columns_like
from revspan.operators.relational import (
    join_lookup,
    get_max_row_per_key,
    find_duplicate_rows,
)
from revspan.operators.series import (
    sum_series_by_key,
    explode_nonzero_months,
    aggregate_to_series,
)
from revspan.sources.inputs import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.sql(f"SELECT {expression}").first()[0]


def test_parse_month_accepts_only_valid_dates_in_supported_formats(spark):
    valid_dates = {
        "15-03-2024": date(2024, 3, 1),
        "2024-02-29": date(2024, 2, 1),
        "31-12-1969": date(1969, 12, 1),
    }
    invalid_dates = [
        "29-02-2023",
        "1-4-2023",
        " 01-06-2022",
        "2024-04-01\n",
        "2024-07",
        "01-01-0000",
        "",
        "١5-03-2024",
        None,
    ]
    months_df = create_small_dataframe(
        spark, [(month,) for month in [*valid_dates, *invalid_dates]], "month STRING"
    )
    parsed = dict(months_df.selectExpr("month", dates.parse_month("month")).collect())
    assert parsed == valid_dates | dict.fromkeys(invalid_dates)


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (dates.month_diff("DATE '2024-01-31'", "DATE '2024-02-01'"), 1),
        (dates.month_start(dates.month_id("DATE '1969-11-30'")), date(1969, 11, 1)),
        (dates.fiscal_position(dates.month_id("DATE '2024-04-01'"), 4), 1),
        (dates.fiscal_position(dates.month_id("DATE '1960-03-01'"), 4), 12),
        (dates.month_range("3", "2"), None),
        (dates.month_label("DATE '2005-09-01'"), "SEP-05"),
        (dates.utc_date("TIMESTAMP '2024-01-31 23:59:59Z'"), date(2024, 1, 31)),
        (
            dates.billed_month("TIMESTAMP '2024-01-31 23:59:59Z'", "timestamp"),
            date(2024, 1, 1),
        ),
        (
            money.from_cents(money.to_cents("-9999999999999999.99")),
            Decimal("-9999999999999999.99"),
        ),
        (money.ratio("1", "0"), None),
        (text.ascii_lower("'ÀB'"), "Àb"),
        (text.clean_text("'  CAFÉ   Ltd '"), "café ltd"),
        (text.strip_accents("'CAFÉ ﬁne'"), "cafe fine"),
        (text.literal("it's \\n ${HOME}"), "it's \\n ${HOME}"),
        (keys.hash_key(["'a'", "NULL", "12"]), hashlib.md5(b"a12").hexdigest()),
        (keys.hash_key([]), hashlib.md5(b"").hexdigest()),
    ],
    ids=lambda value: str(value)[:24],
)
def test_expression(evaluate, expression, expected):
    assert evaluate(expression) == expected


def test_binary_and_delimited_hash_keys_avoid_concatenation_collisions(spark):
    df = create_small_dataframe(
        spark,
        [("a", "bc"), ("ab", "c"), ("abc", ""), ("abc", None)],
        "x STRING, y STRING",
    )
    key_exprs = (
        keys.hash_key(["x", "y"]),
        keys.hash_key(["x", "y"], "|"),
        keys.binary_hash_key(["x", "y"]),
    )
    assert tuple(
        df.selectExpr(*(f"count(DISTINCT {key})" for key in key_exprs)).first()
    ) == (1, 3, 4)


def test_columns_are_selected_by_keyword(spark):
    df = create_small_dataframe(
        spark,
        [(None, 7, "k")],
        "Product_Level_1 STRING, product_no INT, PRODUCT_KEY STRING",
    )
    columns = columns_like(df.columns, "PRODUCT", exclude=["product_key"])
    assert df.selectExpr(*fill_nulls_with_empty(columns)).first().asDict() == {
        "Product_Level_1": "",
        "product_no": "7",
    }


def test_null_safe_key_matching_is_configurable(spark):
    combinations = [("a", "b"), ("a", None), (None, "b"), ("a", "")]
    df = create_small_dataframe(spark, combinations, "level_1 STRING, level_2 STRING")
    lookup_df = df.selectExpr("*", "array(level_1, level_2) AS origin")
    assert {
        tuple(row[:2]): tuple(row.origin)
        for row in join_lookup(df, lookup_df, df.columns).collect()
    } == {key: key for key in combinations}
    assert (
        join_lookup(
            df, lookup_df, columns_like(df.columns, "level"), nulls_match=False
        ).count()
        == 2
    )
    assert sorted(
        get_max_row_per_key(df, ["level_1"], ["level_2"]).collect(), key=str
    ) == [("a", "b"), (None, "b")]


def test_duplicate_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(3001).selectExpr("IF(id = 0, 'single', NULL) AS key", "id")
    duplicates = find_duplicate_rows(df, ["key"], ["id"]).collect()
    assert sorted(row.rn for row in duplicates) == list(range(2, 3001))
    assert len({row.id for row in duplicates}) == 2999


def test_series_preserve_amounts_across_multi_year_gaps(spark):
    amounts = [
        ("a", -700, 5),
        ("a", -1, 2),
        ("a", -1, 1),
        ("a", 660, 7),
        ("b", 660, -7),
        ("b", 12, 4),
    ]
    series_df = aggregate_to_series(
        create_small_dataframe(spark, amounts, "key STRING, month_id INT, arr BIGINT"),
        ["key"],
        "arr",
    )
    total_df = sum_series_by_key(
        series_df.selectExpr("'all' AS key", "arr_series"), ["key"], arr="arr_series"
    )
    assert dict(
        explode_nonzero_months(total_df, "arr").selectExpr("month_id", "arr").collect()
    ) == {-700: 5, -1: 3, 12: 4}
