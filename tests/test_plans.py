"""The physical plans have the shape the jobs are designed for."""

from dinerflow.plans import history, listings, summary


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_is_one_broadcast_join_and_one_shuffle(spark, sf001):
    plan = _plan(summary.listing_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(cuisines), IsNotNull(country_code)]" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(listings.top_restaurants_by_votes_per_city(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_latest_snapshot_combines_before_the_shuffle(spark, sf001):
    plan = _plan(history.restaurant_latest_snapshot(spark, sf001))
    assert "partial_min_by" in plan
    assert "Window" not in plan


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = _plan(listings.load_row_counts(spark, sf001))
    assert "ReadSchema: struct<filedate:int>" in plan
