"""Compare each job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from cohortstats.plans.catalog import jobs, load_sql
from cohortstats.session import settings
from tests.support import assert_same_rows, run_sql

JOBS_WITH_SQL = [name for name in jobs() if load_sql(name)]
parametrize_sql_jobs = pytest.mark.parametrize("name", JOBS_WITH_SQL)

# Together, these jobs cover every execution plan for hot keys and for tables too large to broadcast.
REPRESENTATIVE_JOBS = {
    "risk_level_transitions",
    "impute_by_site",
    "deduplicate_patients",
    "link_exams_to_records",
    "stream_score_exams",
}


def assert_job_matches_sql(spark, name, data_dir):
    assert_same_rows(jobs()[name](spark, data_dir), run_sql(load_sql(name), data_dir))


@pytest.mark.exhaustive
@parametrize_sql_jobs
def test_matches_sql_on_sample_tables(spark, name, sample_dir):
    assert_job_matches_sql(spark, name, sample_dir)


@parametrize_sql_jobs
def test_matches_sql_on_edge_cases(spark, name, odd_dir):
    assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        (
            job
            if job in REPRESENTATIVE_JOBS
            else pytest.param(job, marks=pytest.mark.exhaustive)
        )
        for job in JOBS_WITH_SQL
    ],
)
def test_matches_sql_with_large_data_plans_and_non_default_session_config(
    spark, name, odd_dir, as_if_large
):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_job_matches_sql(spark, name, odd_dir)


@pytest.mark.exhaustive
@parametrize_sql_jobs
def test_matches_sql_on_constant_data(spark, name, flat_dir):
    assert_job_matches_sql(spark, name, flat_dir)


@pytest.mark.exhaustive
@parametrize_sql_jobs
def test_matches_sql_on_empty_tables(spark, name, empty_dir):
    assert_job_matches_sql(spark, name, empty_dir)
