"""Tests that each deterministic job matches its reference SQL."""

from importlib.resources import files

import pytest

from forkcast.cli import discover_jobs
from forkcast.jobs.sql import expected_sql
from tests.support import assert_same_rows, physical_plan, run_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [
    name for name in JOBS if (files("forkcast.jobs.sql") / f"{name}.sql").is_file()
]

# Together, these jobs cover every operator that has a separate code path for large or skewed input.
SKEW_SENSITIVE_JOBS = [
    "ingest_feed_pages",
    "validate_records",
    "ordered_export",
    "visit_history",
    "build_features_exploratory",
    "design_matrix",
    "rolling_name_profiles",
    "partial_name_search",
    "incremental_history_update",
    "snapshot_changes",
]


def assert_job_matches_sql(spark, data_dir, job_name):
    result_df = JOBS[job_name](spark, data_dir)
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )
    assert_same_rows(result_df, run_sql(data_dir, expected_sql(job_name)))


@pytest.mark.parametrize("name", SKEW_SENSITIVE_JOBS)
def test_job_matches_sql_on_skewed_data_with_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    assert_job_matches_sql(spark, awkward_dir, name)
