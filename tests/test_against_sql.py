"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from tests.support import assert_matches_sql, sample_extract_path
from wardflow.jobs import JOBS, load_reference_sql

JOBS_WITH_REFERENCE_SQL = [
    pytest.param(job, id=name) for name, job in JOBS.items() if load_reference_sql(job)
]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_extract(spark, job):
    extract_dir = sample_extract_path("sf0.001")
    assert_matches_sql(job(spark, extract_dir), load_reference_sql(job), extract_dir)


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_groups_split_into_blocks(
    spark, awkward_extract, tiny_blocks, job
):
    assert (
        assert_matches_sql(
            job(spark, awkward_extract), load_reference_sql(job), awkward_extract
        )
        > 0
    )
