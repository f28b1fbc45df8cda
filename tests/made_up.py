"""Synthetic billing data for tests. All names, tax numbers and amounts are fictitious."""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from revspan.sources.inputs import LINE_FIELDS
from revspan.sources.mapping import STANDARD_MAPPING

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DECIMAL(18,2)": pa.decimal128(18, 2),
}
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_LINE_ARROW_FIELDS = {
    name: _ARROW_TYPES[data_type] for name, data_type in LINE_FIELDS.items()
}
_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "billing_lines": pa.schema(
        {"line_id": _ID, **_LINE_ARROW_FIELDS, "posted_at": _UTC_TIMESTAMP}
    ),
    "billing_changes": pa.schema(
        {
            "change_id": _ID,
            "op": _TEXT,
            "changed_at": _UTC_TIMESTAMP,
            "line_id": _ID,
            **_LINE_ARROW_FIELDS,
        }
    ),
    "billing_exports": pa.schema(
        {"record_id": _ID, "file_name": _TEXT, "line_no": pa.int32(), "raw_line": _TEXT}
    ),
    "accounts": pa.schema(
        {
            "account_id": _ID,
            "parent_id": _ID,
            "customer_name": _TEXT,
            "tax_ref": _TEXT,
            "billing_domain": _TEXT,
        }
    ),
    "column_mappings": pa.schema(
        {
            "mapping_id": _ID,
            "profile": _TEXT,
            "source_column": _TEXT,
            "mapped_column": _TEXT,
            "dimension": _TEXT,
        }
    ),
    "subscriptions": pa.schema(
        {
            "contract_id": _ID,
            "renewed_from": _ID,
            "customer_name": _TEXT,
            "service_line": _TEXT,
            "subservice": _TEXT,
        }
        | {
            "start_date": pa.date32(),
            "end_date": pa.date32(),
            "contract_value": pa.decimal128(18, 2),
        }
    ),
}

_line_ids = count(1)


def line(
    customer: str | None, month_no: int, amount: object = 100, **overrides
) -> dict:
    """Build a recurring billing line. Month 1 is January 2024; values above 12 roll over into later years."""
    year = 2024 + (month_no - 1) // 12
    month = (month_no - 1) % 12 + 1
    return {
        **{
            name: "x"
            for name, data_type in LINE_FIELDS.items()
            if data_type == "STRING"
        },
        "line_id": next(_line_ids),
        "contract_id": None,
        "customer_name": customer,
        "is_recurring": "Recurring",
        "service_line": "Hosting",
        "subservice": "Basic",
        "month": f"15-{month:02d}-{year}",
        "revenue": None if amount is None else Decimal(str(amount)),
        "entity_id": 1,
        "quantity": 1,
        "posted_at": datetime(year, month, 20, tzinfo=UTC),
        **overrides,
    }


def lines(
    customer: str | None, month_nos, amount: object = 100, **overrides
) -> list[dict]:
    """Build one billing line for each of the given months."""
    return [line(customer, month_no, amount, **overrides) for month_no in month_nos]


def make_change(change_id: int, op: str, hour: int, target: dict, **overrides) -> dict:
    """Build a CDC event for the target line, timestamped at the given UTC hour on 2027-03-01."""
    after_image = {} if op == "D" else target | overrides
    changed_at = datetime(2027, 3, 1, hour, tzinfo=UTC)
    return after_image | {
        "change_id": change_id,
        "op": op,
        "changed_at": changed_at,
        "line_id": target["line_id"],
    }


def table(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema."""
    return pa.Table.from_pylist(rows, SCHEMAS[name])


def append_input_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> str:
    """Append rows to the named input table as a new Parquet file and return the data directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = table(name, rows) if isinstance(rows, list) else rows
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(data_dir)


_EDGE_CASE_NAMES = [
    None,
    "",
    "Acme",
    "acme",
    " Acme",
    'Acme, "Inc"',
    "Café",
    "Café",
    "\U0001f3ed Works",
    "Ａ",
    "n" * 1500,
]
_EDGE_CASE_NAMES += [f"Firm {number}" for number in range(30)]
_INVALID_MONTHS = [
    None,
    "",
    "31-02-2024",
    "1-4-2024",
    "2024-04-01 ",
    "2024-04-01\n",
    "01-13-2024",
    "2023-02-29",
]
# Overrides for a customer's default line. Several cause hash key collisions, within one column group or across two.
_EDGE_CASE_OVERRIDES = [
    {"customer_sector": None},
    {"customer_sector": ""},
    {"customer_size": "Large"},
    {"customer_size": "xx", "customer_type": ""},
    {"region": None},
    {"region": ""},
    {"region": "xRe", "is_recurring": "curring"},
    {"region": "xRecurring", "is_recurring": None},
    {"is_recurring": "1"},
    {"is_recurring": "Non-recurring"},
    {"is_recurring": "recurring"},
    {"subservice": None},
    {"subservice": ""},
    {"service_line": None},
    {"entity_id": 2, "entity": "Second"},
    {"entity_id": None, "entity": "1x"},
]


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    rows = []
    for name in _EDGE_CASE_NAMES:
        first_month = rng.randrange(-12, 18)
        months = [
            month
            for month in range(first_month, first_month + rng.randrange(1, 30))
            if month <= 26
        ]
        for _ in range(rng.randrange(4)):
            gap_start, gap_length = rng.randrange(
                first_month, first_month + 20
            ), rng.choice([1, 2, 2, 3, 4, 5, 14])
            months = [
                month
                for month in months
                if not gap_start < month <= gap_start + gap_length
            ]
        for _ in range(rng.randrange(1, 4)):
            defaults = {
                "service_line": rng.choice(["Hosting", "Support", "Data"]),
                "subservice": rng.choice("AB"),
            }
            overrides = rng.choice(_EDGE_CASE_OVERRIDES)
            for month in months[rng.choice([0, 0, 3]) : rng.choice([None, None, -4])]:
                fields = defaults | (overrides if rng.random() < 0.3 else {})
                fields |= {
                    "quantity": rng.choice([1, 2, 3, 0, -1, None]),
                    "contract_id": rng.choice([None, *range(60)]),
                }
                amount = Decimal(
                    rng.choice(
                        [
                            "100",
                            "100",
                            "100",
                            "100.04",
                            "150",
                            "-100",
                            "33.33",
                            "0",
                            "90000",
                        ]
                    )
                )
                rows.append(line(name, month, amount, **fields))
                if rng.random() < 0.15:
                    rows.append(
                        line(
                            name,
                            month,
                            -amount,
                            **fields | rng.choice([{}, {"entity_id": 3}, overrides]),
                        )
                    )
    for row in rows:
        row["posted_at"] += timedelta(
            hours=rng.choice([0, 0, -900, 287, 288, 1700, 11000])
        )
        if rng.random() < 0.03:
            row |= rng.choice(
                [{"month": month} for month in _INVALID_MONTHS] + [{"revenue": None}]
            )
    rows += lines("Regraded", range(1, 7)) + lines(
        "Regraded", range(7, 12), customer_size="Large", company_size=None
    )
    rows += rng.sample(rows, 20)
    rng.shuffle(rows)
    return rows


def _make_edge_case_changes(
    rng: random.Random, billing_lines: list[dict]
) -> list[dict]:
    targets = rng.sample(billing_lines, 14) + lines("Newcomer", range(3, 8))
    edits = [
        {},
        {"revenue": Decimal(7)},
        {"customer_name": "Firm 1"},
        {"customer_name": ""},
        {"month": "2024-08-31"},
    ]
    changes = [
        make_change(
            change_id,
            rng.choice("IUUUDDuX"),
            rng.randrange(3),
            rng.choice(targets),
            **rng.choice(edits + _EDGE_CASE_OVERRIDES),
        )
        for change_id in rng.sample(range(1000), 45)
    ]
    return changes + changes[:8]


def _make_edge_case_exports(rng: random.Random) -> list[dict]:
    # Mix deliberately malformed synthetic CSV lines with valid ones.
    malformed_lines = [
        None,
        "",
        "a;b;c",
        '"open,x,x,x,x,1,01-01-2024,1,L',
        'a"b,x,x,x,x,1,01-01-2024,1,L',
        "x," * 9,
        '"a"b' + ",x" * 8,
    ]
    accounts = [
        "Acme",
        "Firm 2",
        "Exported",
        '"Acme, ""Inc"""',
        '""',
        "",
        '"two\nlines"',
        '"' + 'q""' * 4000 + '"',
    ]
    amounts = [
        "100",
        "100",
        "-5.5",
        '"7.25"',
        "",
        "0",
        '"1,250.00"',
        "1e3",
        "1.234",
        "1" * 17,
        " 1",
    ]
    periods = [f"01-{month:02d}-2024" for month in range(1, 13)] + [
        "2025-01-31",
        "31-04-2024",
        "",
    ]
    raw_lines = malformed_lines + [
        f"{rng.choice(accounts)},Retail,,Hosting,A,Recurring,{rng.choice(periods)},{rng.choice(amounts)},L1"
        for _ in range(150)
    ]
    rng.shuffle(raw_lines)
    return [
        {
            "record_id": i,
            "file_name": f"export_{i // 60}.csv",
            "line_no": i % 60 + 1,
            "raw_line": raw_line,
        }
        for i, raw_line in enumerate(raw_lines)
    ]


def _pick_parent_id(rng: random.Random, node: int) -> int | None:
    """Return a parent ID. Nodes 0-69 form a chain, 70-73 a three-node cycle with a tail, and the rest are random."""
    if node < 74:
        return {0: None, 70: 72}.get(node, node - 1)
    return rng.choice([None, node, 999, rng.randrange(120), rng.randrange(120)])


def _make_edge_case_subscriptions(rng: random.Random) -> list[dict]:
    start_dates = [
        date(2024, 1, 31),
        date(2024, 2, 29),
        date(2023, 11, 15),
        date(2025, 12, 1),
        None,
    ]
    return [
        {
            "contract_id": contract_id,
            "renewed_from": _pick_parent_id(rng, contract_id),
            "customer_name": rng.choice(_EDGE_CASE_NAMES),
            "service_line": rng.choice(["Hosting", "Support", None]),
            "subservice": ("Basic", "Extra", "Basic", "", None)[contract_id % 5],
            "start_date": (start_date := rng.choice(start_dates)),
            "end_date": start_date
            and start_date
            + timedelta(days=rng.choice([-1, 0, 28, 29, 59, 60, 364, 900])),
            "contract_value": rng.choice(
                [Decimal(1200), Decimal("100.01"), Decimal("-99.99"), Decimal(0), None]
            ),
        }
        for contract_id in range(120)
    ]


def _make_edge_case_accounts(rng: random.Random) -> list[dict]:
    # The first 60 accounts have shuffled IDs and form a chain, linked alternately by tax number and billing domain.
    return [
        {
            "account_id": account_id,
            "parent_id": _pick_parent_id(rng, account_id),
            "customer_name": (
                rng.choice(_EDGE_CASE_NAMES)
                if i >= 60
                else rng.choice([None, f"Branch {i}"])
            ),
            "tax_ref": (
                (" t ", "T  ")[i % 2] + str(i // 2)
                if i < 60
                else rng.choice([None, "", " "])
            ),
            "billing_domain": (
                f"d{(i + 1) // 2}.example"
                if i < 60
                else rng.choice([None, "", "acme", f"e{i}.example"])
            ),
        }
        for i, account_id in enumerate(rng.sample(range(120), 120))
    ]


def _make_edge_case_mappings() -> list[dict]:
    required = [
        ("MONTH", "Month", "null"),
        ("revenue", "revenue", None),
        ("is_recurring", "revenue_type", None),
    ]
    required += [
        ("service_line", "product_level_1", "product"),
        ("Customer_Name", "Customer_Level_1", "customer"),
    ]
    profiles = {
        "standard": STANDARD_MAPPING.entries,
        "odd/names [*]": [
            ("region", "customer_level 2", "customer"),
            ("quantity", "volume", None),
            ("entity", "customer_key", "customer"),
            ("subservice", "product_churn", "product"),
            *required,
        ],
        "incomplete": required[1:],
        "muddled": [
            *required,
            (None, "other_dim_1", "other"),
            (" region", "OTHER_DIM_1", "other"),
            ("region", None, None),
            ("region", "customer_product", "customer"),
            ("region", "customer_area", "Customer"),
            ("region", "other_area", None),
        ],
    }
    entries = [
        (profile, *entry) for profile, rows in profiles.items() for entry in rows
    ]
    return [
        dict(zip(SCHEMAS["column_mappings"].names, (i, *entry), strict=True))
        for i, entry in enumerate(entries)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all six input tables with edge case data that is reproducible for a given seed."""
    rng = random.Random(seed)
    billing_lines = _make_edge_case_lines(rng)
    append_input_file(data_dir, "billing_lines", billing_lines)
    append_input_file(
        data_dir, "billing_changes", _make_edge_case_changes(rng, billing_lines)
    )
    append_input_file(data_dir, "billing_exports", _make_edge_case_exports(rng))
    append_input_file(data_dir, "subscriptions", _make_edge_case_subscriptions(rng))
    append_input_file(data_dir, "accounts", _make_edge_case_accounts(rng))
    return append_input_file(data_dir, "column_mappings", _make_edge_case_mappings())
