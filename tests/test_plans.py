"""Physical-plan properties that keep the jobs fast at scale."""

import re

import pytest

from stockcast.plans import queries as q

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tiny(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize(
    "name",
    [ "landing_quality_report",
     "series_gap_report", "daily_sales"],
)
def test_no_python_evaluation(spark, tiny, name):
    assert not PYTHON_NODES.search(physical(getattr(q, name)(spark, tiny)))


@pytest.mark.parametrize("name", ["apply_sales_corrections", "landing_quality_report"])
def test_sales_are_dealt_out_before_they_are_grouped(spark, tiny, name):
    plan = physical(getattr(q, name)(spark, tiny))
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_reports_read_only_the_columns_they_use(spark, tiny):
    plan = physical(q.stockout_by_product(spark, tiny))
    assert "ReadSchema: struct<product_id:string,stockout_probability:decimal(5,4)>" in plan
