"""Readers for the input tables of a data folder and for sources given by table name or path."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The payload columns of a billing line, excluding its id and posting timestamp.
LINE_FIELDS = {
    "contract_id": "BIGINT",
    "customer_name": "STRING",
    "customer_sector": "STRING",
    "customer_size": "STRING",
    "customer_type": "STRING",
    "is_organic": "STRING",
    "anon_customer_size": "STRING",
    "anon_sic_section": "STRING",
    "client_business_type": "STRING",
    "company_size": "STRING",
    "region": "STRING",
    "is_recurring": "STRING",
    "service_line": "STRING",
    "subservice": "STRING",
    "month": "STRING",
    "revenue": "DECIMAL(18,2)",
    "entity_id": "BIGINT",
    "entity": "STRING",
    "quantity": "INT",
}
_LINE_DDL = ", ".join(f"{name} {data_type}" for name, data_type in LINE_FIELDS.items())
BILLING_LINES_SCHEMA = f"line_id BIGINT, {_LINE_DDL}, posted_at TIMESTAMP"
BILLING_CHANGES_SCHEMA = (
    f"change_id BIGINT, op STRING, changed_at TIMESTAMP, line_id BIGINT, {_LINE_DDL}"
)
# Formats for which a file listing is enough to detect data changes.
FILE_FORMATS = ("parquet", "orc", "csv", "json")


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of them."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a data folder."""
    return spark.read.parquet(input_path(data_dir, table))


def read_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the billing table: one row per charge or credit note and billed month."""
    return read_input(spark, data_dir, "billing_lines")


def _infer_format(source: str, source_format: str | None) -> str:
    suffix = source.rstrip("/").rpartition(".")[2].lower()
    if source_format or suffix in FILE_FORMATS:
        return source_format or suffix
    return "parquet" if "/" in source else "table"


def read_source(
    spark: SparkSession, source: str, source_format: str | None = None
) -> DataFrame:
    """Read a billing table from the catalog or from files.

    Without ``source_format``, the format is inferred from the file extension. Other paths default
    to Parquet, and a name without a slash is a catalog table. CSV files must have a header.
    """
    if (source_format := _infer_format(source, source_format)) == "table":
        return spark.table(source)
    options = {
        "csv": {"header": "true", "escape": '"'},
        "json": {"primitivesAsString": "true"},
    }
    return spark.read.load(
        source, format=source_format, **options.get(source_format, {})
    )


def listing_digest(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of every file under ``path``, without reading file contents."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    digest_expr = "sum(CAST(xxhash64(path, length, modificationTime) AS DECIMAL(38)))"
    return " ".join(map(str, files_df.selectExpr("count(*)", digest_expr).first()))


def get_source_version(
    spark: SparkSession, source: str, source_format: str | None = None
) -> str | None:
    """Return a fingerprint of the source for change detection, or None if that would require reading its rows."""
    source_format = _infer_format(source, source_format)
    return (
        f"{source_format} {listing_digest(spark, source)}"
        if source_format in FILE_FORMATS
        else None
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or run metrics, via Arrow so that it needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
