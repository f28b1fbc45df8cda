"""Helpers for capturing a job's physical plans and inspecting its shuffles and checkpoints."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_keys(*plans: str) -> list[str]:
    """Return the partitioning keys of each shuffle in the given plans."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for plan in plans
        for keys in re.findall(r"Exchange \w+partitioning(.*)", plan)
    ]


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every checkpoint and Parquet write within the context."""
    plans = []
    original_checkpoint = ClassicDataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def record_and_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(plan_text(df))
        return original_checkpoint(df)

    def record_and_write_parquet(writer: DataFrameWriter, path: str, **options) -> None:
        plans.append(plan_text(writer._df))
        original_parquet(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", record_and_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", record_and_write_parquet)
        yield plans
