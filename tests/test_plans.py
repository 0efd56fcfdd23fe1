"""Physical plans: pruned scans, no Python evaluation, partial aggregation
before shuffles, and partial limits for per-group top-k."""

import re

import pytest

from lapsewatch import jobs


def final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def initial_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str, table: str):
    cols = set()
    for m in re.finditer(r"FileScan parquet [^\[]*\[([^\]]*)\][^\n]*" + table, plan):
        cols |= {c.split("#")[0] for c in m.group(1).split(",")}
    return cols


@pytest.mark.parametrize("name", ["customer_profile", "segment_churn_summary", "risk_tier_breakdown",
                                  "weekly_churn_series", "data_quality_report", "churn_by_nation",
                                  "revenue_concentration", "account_history_scd2", "order_gap_stats"])
def test_no_python_evaluation(spark, sf0001, name):
    plan = initial_plan(getattr(jobs, name)(spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_profile_reads_only_needed_columns(spark, sf0001):
    plan = initial_plan(jobs.segment_churn_summary(spark, sf0001))
    assert scanned_columns(plan, "order_headers") == {"o_orderkey", "o_custkey", "o_totalprice",
                                                      "o_orderdate", "ingested_at"}
    assert scanned_columns(plan, "accounts") == {"c_custkey", "c_mktsegment"}


def test_dedup_and_profile_aggregate_partially_before_shuffle(spark, sf0001):
    plan = initial_plan(jobs.customer_profile(spark, sf0001))
    assert "SortAggregate" not in plan
    assert plan.count("partial_max_by") >= 1 and plan.count("partial_count") >= 1


def test_top_k_per_segment_limits_before_shuffle(spark, sf0001):
    plan = initial_plan(jobs.top_churned_per_segment(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_weekly_history_has_no_nested_loop_or_cartesian_join(spark, sf0001):
    for name in ("weekly_churn_series", "weekly_churn_flows", "churn_threshold_sweep", "snapshot_diff"):
        plan = final_plan(getattr(jobs, name)(spark, sf0001))
        assert "NestedLoop" not in plan and "Cartesian" not in plan, name
