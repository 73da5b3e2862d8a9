"""Compare each job with its reference SQL query, where one exists, on sample and edge-case data."""

import importlib
import importlib.util

import pytest

from likemind.cli import discover_jobs
from tests.support import assert_same_rows, run_sql


def jobs_with_reference_sql():
    for name, job in discover_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module) and hasattr(
            importlib.import_module(sql_module), name.upper()
        ):
            yield pytest.param(
                job, getattr(importlib.import_module(sql_module), name.upper()), id=name
            )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
@pytest.mark.parametrize(("job", "statement"), list(jobs_with_reference_sql()))
def test_job_matches_reference_sql(results, request, folder, job, statement):
    assert_same_rows(
        results[job, folder].result(),
        run_sql(request.getfixturevalue(folder), statement),
    )
