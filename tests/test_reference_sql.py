"""Every job that ships reference SQL returns exactly the rows the SQL states."""

import pytest

from marquee.jobs import core, marts, profiling, reference_sql, reference_sql_names, reports
from tests.compare import assert_same_rows

JOBS = {}
for module in (core, marts, reports, profiling):
    for name in dir(module):
        JOBS.setdefault(name, getattr(module, name))


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    from tests.compare import data_dir
    source = data_dir(scale)
    assert_same_rows(JOBS[name](spark, source), source, reference_sql(name))
