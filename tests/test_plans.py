"""Plan shape and partitioning independence of the report."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.operators.kpis import is_approved, is_taken
from orderlens.plans import operator_reports
from orderlens.plans.inputs import Inputs
from tests.conftest import data_dir, spark_rows


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_is_jvm_only_with_partial_aggregation(spark):
    path = data_dir("sf0.01")
    plan = executed_plan(operator_reports.operator_kpis(spark, path))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "WindowGroupLimit" in plan
    assert "partial_count" in plan or "partial_sum" in plan


def test_window_load_pushes_filters_into_the_scan(spark):
    from orderlens.operators.change_store import feed, in_closed_window_raw

    records = Inputs(spark, data_dir("sf0.01")).change_records
    df = in_closed_window_raw(feed(records, "User"), "2024-09-12", "2024-09-13")
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(created_at,2024-09-12)" in plan
    assert "EqualTo(performer_kind,User)" in plan


def test_report_does_not_depend_on_partitioning(spark):
    path = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(operator_reports.operator_kpis(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(operator_reports.operator_kpis(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_per_operator_counts_add_up(spark):
    path = data_dir("sf0.01")
    inputs = Inputs(spark, path)
    report = operator_reports.operator_kpis(spark, path).agg(
        F.sum("orders_taken"), F.sum("approved"), F.sum("rejected")
    ).first()
    store = inputs.store().agg(
        F.count_if(is_taken()), F.count_if(is_approved()), F.count_if(F.col("new_status_id") == 13)
    ).first()
    assert tuple(report) == tuple(store)
