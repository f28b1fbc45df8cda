"""Mappings from source columns to model columns."""

import csv
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import SparkSession

from revspan.functions.columns import columns_like

MAPPING_SCHEMA = "source_column STRING, mapped_column STRING, dimension STRING"
DIMENSION_GROUPS = ("customer", "product", "other")
REQUIRED_COLUMNS = (
    "customer_level_1",
    "product_level_1",
    "revenue_type",
    "month",
    "revenue",
)

# Names that contain a dimension group name but are reserved for the model's derived columns.
_RESERVED_NAME_PATTERN = re.compile(
    r"(customer|product|other)_key|.*_events_key|(customer|product)_(join|start|end|churn)_month"
    r"|(.*_)?((customer|product)_(new|churn|existing)(_flag)?|new_customer)"
)
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class MappingError(ValueError):
    """Raised when a column mapping is invalid."""


class MappingEntry(NamedTuple):
    """One mapped column. ``dimension`` is its dimension group, or None or 'null' if it has none."""

    source_column: str
    mapped_column: str
    dimension: str | None = None


def normalize_column_name(name: str) -> str:
    """Lowercase the ASCII letters of a column name for case-insensitive comparison."""
    return name.translate(_ASCII_LOWER)


@dataclass(frozen=True)
class ColumnMapping:
    """An ordered column mapping. The entry order also determines the column order in hash keys."""

    entries: tuple[MappingEntry, ...]

    @classmethod
    def of(cls, rows: Iterable[Iterable[str | None]]) -> "ColumnMapping":
        """Build a mapping from (source column, mapped column, dimension group) rows."""
        return cls(tuple(MappingEntry(*row) for row in rows))

    @cached_property
    def columns(self) -> dict[str, MappingEntry]:
        """The entries keyed by model column name.

        The model column name is the lowercased mapped name. A name that is not a simple identifier,
        or that could collide with a model column, becomes ``attribute_<position>_<name>``.
        """
        columns = {}
        for position, entry in enumerate(self.entries, start=1):
            name = normalize_column_name(entry.mapped_column)
            is_valid_name = re.fullmatch(
                r"[a-z][a-z0-9_]*", name
            ) and not _RESERVED_NAME_PATTERN.fullmatch(name)
            if name not in REQUIRED_COLUMNS and not (
                is_valid_name and entry.dimension in DIMENSION_GROUPS
            ):
                name = f"attribute_{position}_{re.sub(r'[^a-z0-9_]', '__', name)}"
            columns[name] = entry
        return columns

    @property
    def dimensions(self) -> list[str]:
        """The columns that identify a segment: all except month and revenue."""
        return [name for name in self.columns if name not in ("month", "revenue")]

    def group(self, dimension: str) -> list[str]:
        """Return the columns of one dimension group."""
        return [
            name for name, entry in self.columns.items() if entry.dimension == dimension
        ]

    @property
    def attributes(self) -> list[str]:
        """The customer, product and other columns, ordered by dimension group."""
        return [
            name for dimension in DIMENSION_GROUPS for name in self.group(dimension)
        ]

    @property
    def customer_levels(self) -> list[str]:
        """The columns that together identify a customer."""
        return columns_like(self.columns, "customer_level")

    @property
    def product_levels(self) -> list[str]:
        """The columns that together identify a product."""
        return columns_like(self.columns, "product_level")

    @property
    def levels(self) -> list[str]:
        """The columns that together identify a customer-product pair."""
        return self.customer_levels + self.product_levels

    def source_columns(self, available_columns: Iterable[str]) -> dict[str, str]:
        """Resolve each model column to its source column, ignoring case. Raise MappingError listing any missing."""
        source_names = {normalize_column_name(name): name for name in available_columns}
        missing = [
            entry.source_column
            for entry in self.entries
            if normalize_column_name(entry.source_column) not in source_names
        ]
        if missing:
            raise MappingError(
                f"mapped columns missing from the source: {', '.join(dict.fromkeys(missing))}"
            )
        return {
            name: source_names[normalize_column_name(entry.source_column)]
            for name, entry in self.columns.items()
        }


def read_mapping(spark: SparkSession, path: str) -> ColumnMapping:
    """Read a mapping from a CSV file with the header ``source_column,mapped_column,dimension``."""
    mapping_df = spark.read.csv(
        path,
        schema=MAPPING_SCHEMA,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
        mode="FAILFAST",
    )
    return ColumnMapping.of(mapping_df.collect())


# The mapping for the billing_lines table, also used as a template for custom mappings.
STANDARD_MAPPING_CSV = (
    files(__package__).joinpath("standard_mapping.csv").read_text(encoding="utf-8")
)
STANDARD_MAPPING = ColumnMapping.of(csv.reader(STANDARD_MAPPING_CSV.splitlines()[1:]))
