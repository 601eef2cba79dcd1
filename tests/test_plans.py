"""Physical plans: broadcast zone joins, pruned scans, no Python in the hot path."""

import re

from cabsight.plans import catalog


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_columns(plan: str, table: str) -> set[str]:
    cols = set()
    for m in re.finditer(r"ReadSchema: struct<([^>]*)>", plan):
        cols |= {c.split(":")[0] for c in m.group(1).split(",") if c}
    return cols


def test_revenue_report_plan(spark, sf001):
    df = catalog.revenue_per_borough(spark, sf001)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    explained = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    cols = scan_columns(explained, "trip_archive")
    assert "store_and_fwd_flag" not in cols and "extra" not in cols and "kafka_timestamp" not in cols
    assert "fare_amount" in cols


def test_joined_trips_uses_two_broadcast_joins(spark, sf001):
    plan = plan_of(catalog.joined_trips(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2


def test_no_python_workers_anywhere_in_batch_reports(spark, sf001):
    for name in ["trips_per_borough_report", "anomaly_counts_report", "fare_percentiles_by_borough",
                 "conform_trip_fields", "duplicate_payloads", "deduplicate_archive"]:
        df = getattr(catalog, name)(spark, sf001)
        plan = plan_of(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan, name
