"""Tests comparing job output with the equivalent reference SQL."""

import pytest

from revspan.jobs import all_jobs
from tests.comparing import assert_matches_sql

JOBS = all_jobs()
# Together, these jobs cover every step of the model, the ledger and the graph operators.
SAMPLE_DATA_JOBS = (
    "price_volume_bridge",
    "rpt_revenue",
    "cohort_retention",
    "export_ingest",
    "renewal_chains",
)


@pytest.mark.parametrize("name", SAMPLE_DATA_JOBS)
def test_job_matches_reference_sql_on_sample_data(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir, at_least=1)
