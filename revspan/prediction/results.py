"""Write prediction job results to the warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from revspan.concurrency import run_concurrently
from revspan.sources.warehouse import Warehouse


def store_results(warehouse: Warehouse, **tables: DataFrame) -> None:
    """Overwrite the named tables in the prediction layer."""
    writes = (
        partial(warehouse.table("prediction", name).replace, df)
        for name, df in tables.items()
    )
    run_concurrently(warehouse.spark, writes)
