"""Physical plans: no Python in the hot path, filters and columns pushed to the scans."""

import pytest

from marquee.jobs import core, marts, reports
from tests.compare import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    marts.top_bottom_five, marts.top_five_increased_rating, core.dim_product, core.fact_product_related_product,
    core.load_rating_feed, core.reject_line_ranges, reports.monthly_category_leaders, reports.user_activity_summary,
])
def test_no_python_udfs_or_cartesian_products(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    text = plan(marts.monthly_item_rating(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(rating), IsNotNull(event_timestamp)]" in text
    assert "ReadSchema: struct<user_id:string,item:string,rating:double,event_timestamp:bigint>" in text
    text = plan(reports.late_rating_report(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_timestamp:bigint,created_at:date>" in text


def test_top_k_limits_rows_before_the_shuffle(spark):
    text = plan(marts.top_five_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
