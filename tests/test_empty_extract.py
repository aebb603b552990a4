"""Check that jobs handle an extract in which every source table is empty."""

import inspect

import pytest

from tests.support import append_to_extract
from wardflow.jobs import JOBS
from wardflow.sources.schemas import SCHEMAS

# These reports emit rows for each day, run or checked column, even when the input is empty.
FIXED_ROW_COUNTS = {
    "blood_stock_by_day": 2 * 91,
    "pending_request_backlog": 2 * 91,
    "sql_daily_board": 91,
    "identity_scheduled_runs": 3,
    "dangling_references": 8,
}


def requires_only_extract(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.fixture(scope="module")
def empty_extract(spark, tmp_path_factory):
    return append_to_extract(
        str(tmp_path_factory.mktemp("empty")), **dict.fromkeys(SCHEMAS, [])
    )


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if requires_only_extract(job)]
)
def test_job_handles_empty_tables(spark, empty_extract, name):
    assert len(JOBS[name](spark, empty_extract).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )
