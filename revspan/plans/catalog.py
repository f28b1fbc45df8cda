"""Publish builds under stable view names so that analysts and dashboards always read the latest build."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from revspan.incremental.changes import billing_changes_merge
from revspan.operators.relational import union_all
from revspan.plans.build import build_all, load_mapping
from revspan.plans.stored import PUBLISHED_VIEWS, summarize_tables, view_name
from revspan.sources.folders import materialize
from revspan.sources.inputs import read_billing_lines
from revspan.sources.warehouse import Warehouse


def catalog_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    mapping_file: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Publish the model from the original and then the corrected billing lines, summarizing the views after each build.

    Each schema is named ``<prefix><layer>``. Without ``output``, the tables last only for this Spark
    application, so their schemas default to a unique prefix.
    """
    warehouse = Warehouse(spark, output)
    mapping = load_mapping(spark, mapping_file)
    if prefix is None:
        prefix = "" if output else f"trial_{uuid4().hex[:8]}_"
    sources = read_billing_lines(spark, data_dir), billing_changes_merge(
        spark, data_dir, warehouse.location
    )
    summaries = []
    for build_no, source in enumerate(sources, 1):
        build_all(source, mapping, warehouse, publish_as=prefix)
        summary_df = summarize_tables(
            spark, lambda name: spark.table(view_name(prefix, name))
        )
        summaries.append(
            materialize(summary_df.selectExpr(f"{build_no} AS build_no", "*"))
        )
    report_df = union_all(summaries).join(
        warehouse.table(*PUBLISHED_VIEWS).read(), "table_name"
    )
    return report_df.selectExpr(
        "build_no", "table_name", "layer", "sql_name", "row_count", "control_total"
    )
