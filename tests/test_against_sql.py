"""Every query with reference SQL returns the same rows as DuckDB does."""

import pytest

from lapsewatch import jobs
from lapsewatch.oracle import all_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark, same_rows

SQL = all_sql()

# Queries whose row order is part of the result.
ORDERED = {"lapsed_customers", "silent_customers", "segment_churn_summary", "risk_tier_breakdown",
           "segment_anomalies", "churn_by_nation", "tier_distribution", "churn_threshold_sweep",
           "weekly_churn_flows", "late_order_report"}


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_query_matches_sql(spark, name, dataset):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    got = rows_of_spark(getattr(jobs, name)(spark, base))
    want = rows_of_duck(duck(base), SQL[name])
    assert same_rows(got, want, ordered=name in ORDERED), diff(got, want)
