import os
from pathlib import Path

import pytest

from revspan.session import get_session
from tests.made_up import table, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Its time zone is far from UTC to catch results that depend on the session time zone."""
    session = get_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory containing a small synthetic dataset with frequent data quality issues of every kind."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def frame(spark):
    """Factory that builds a DataFrame from test rows with an input table's schema (billing lines by default)."""
    return lambda rows, name="billing_lines": spark.createDataFrame(table(name, rows))
