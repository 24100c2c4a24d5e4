"""Each job with reference SQL gives the SQL's rows, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tickwarden.plans import corrections, jobs
from tickwarden.plans.reference_sql import reference_sql

CASES = sorted(reference_sql())
JOBS = vars(corrections) | vars(jobs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    n = assert_same(JOBS[name](spark, root), root, reference_sql()[name])
    assert n >= 0
