"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from doorstep.cli import discover_jobs
from doorstep.plain_sql import load_statements
from tests.support.compare import assert_same_rows, collect_rows, run_sql


@pytest.mark.parametrize("job", load_statements())
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(data_dir, load_statements()[job])
    assert expected
    assert_same_rows(
        collect_rows(discover_jobs()[job](spark, data_dir)), expected, tolerance=1e-8
    )
