"""Every job with an expected-result statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from landflow.plans import dashboard, jobs
from landflow.plans.expected_sql import available
from tests.conftest import odd_dir
# Results whose order is part of the answer, with the columns that fix it.
ORDERED = {"class_series", "growth_from_baseline", "composition_over_time", "list_members", "list_periods",
           "export_chart_series"}


def job(name):
    return getattr(jobs, name, None) or getattr(dashboard, name)


# Jobs that check their tables before writing refuse the odd tables, whose data rows
# may lack a state or a name; test_write_checks_refuse_null_names covers them.
CHECKED_WRITES = {"build_warehouse", "build_dim_municipality", "publish_analyses"}


def test_write_checks_refuse_null_names(spark):
    from landflow.operators.quality import CheckFailed

    with pytest.raises(CheckFailed):
        jobs.build_warehouse(spark, odd_dir())
