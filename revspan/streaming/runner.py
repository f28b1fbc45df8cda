"""Helpers for starting file streams and writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from revspan.operators.relational import aggregate
from revspan.sources.folders import materialize
from revspan.sources.inputs import (
    BILLING_CHANGES_SCHEMA,
    BILLING_LINES_SCHEMA,
    input_path,
)
from revspan.sources.warehouse import StoredTable, Warehouse

STREAM_SCHEMAS = {
    "billing_lines": BILLING_LINES_SCHEMA,
    "billing_changes": BILLING_CHANGES_SCHEMA,
}
# Cap the files per micro-batch to limit how much of a backlog is reprocessed after a restart.
FILES_PER_BATCH = 10_000


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a directory or a glob. Braces turn the name into a glob that also matches a single file.
    path_glob = input_path(data_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(STREAM_SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path_glob)
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` for each micro-batch.

    ``every`` is the trigger interval, such as '5 minutes'. Without one, the query processes
    the available data and stops. The checkpoint is stored in the warehouse, alongside the
    tables that the query writes.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(write_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{warehouse.location}/checkpoints/{name}"
    ).start()


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, as when Spark replays it after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def merge_batch_totals(
    table: StoredTable,
    keys: Sequence[str],
    totals: DataFrame,
    batch_id: int,
    **agg_funcs: str,
) -> None:
    """Merge a batch's totals into the stored totals by key, skipping batches that are already committed.

    Non-key columns are summed unless ``agg_funcs`` specifies another aggregate function.
    """
    if is_batch_committed(table, batch_id):
        return
    if table.exists():
        totals = materialize(totals)
        measures = (
            f"{agg_funcs.get(name, 'sum')}({name}) AS {name}"
            for name in totals.columns
            if name not in keys
        )
        totals = aggregate(
            totals.unionByName(table.lookup(totals, keys)), keys, *measures
        )
    table.upsert(totals, keys, batch_id=batch_id)
