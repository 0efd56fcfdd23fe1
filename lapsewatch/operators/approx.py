"""Approximate and sampled views for very large order histories.

These trade exactness for one cheap pass: HyperLogLog++ distinct counts,
quantile sketches and a key-hash sample of customers.  Each sketch is a
partial aggregate, merged across tasks, so no group is ever gathered whole.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.profile import order_totals
from lapsewatch.functions.dates import days_between
from lapsewatch.functions.text import normalize_segment
from lapsewatch.params import ChurnParams
from lapsewatch.sources.orders import PROFILE_COLUMNS, current_orders

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 100_000


def approx_active_customers_by_month(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per calendar month (HLL++)."""
    dated = orders.filter(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())
    return (dated.groupBy(F.trunc("o_orderdate", "month").alias("month"))
            .agg(F.approx_count_distinct("o_custkey", rsd).cast("double").alias("active_customers_est"))
            .orderBy("month"))


def customer_value_quantiles(profile: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lifetime revenue per segment."""
    valued = profile.filter(F.col("total_revenue").isNotNull())
    q = F.percentile_approx(F.col("total_revenue").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (valued.groupBy("c_mktsegment")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
            .select("c_mktsegment", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy(F.asc_nulls_first("c_mktsegment")))


def heavy_hitter_customers(orders: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Customers placing at least ``min_share`` of all orders.

    Counting per customer is a partially aggregated group-by: each task
    combines its rows per customer before the shuffle, so a customer with a
    large share of all orders costs one row per task, and the count is
    exact.  The total is a scalar subquery, broadcast to the filter.
    """
    keyed = orders.filter(F.col("o_custkey").isNotNull())
    total = keyed.agg(F.count(F.lit(1))).scalar()
    counts = keyed.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    return (counts.filter(F.col("n") >= F.lit(min_share) * total)
            .select("o_custkey", F.col("n").cast("double").alias("est_orders"),
                    (F.col("n") / total).cast("double").alias("est_share"))
            .orderBy(F.desc("est_orders")))


def sampled_churn_rate(accounts: DataFrame, order_headers: DataFrame, params: ChurnParams,
                       fraction: float = 0.1, seed: int = 42, z: float = 1.96) -> DataFrame:
    """Per-segment churn rate estimated from a sample of customers, with a
    Wilson score interval.

    Customers are sampled by a seeded hash of their key, so the raw order rows of
    sampled customers are selected by the same test, without a join, before
    repeats and corrections are resolved.  An order that a correction moved to a
    customer outside the sample still counts for the one it was moved from; such
    moves are rare.  ``fraction`` of 1.0 gives the exact rate.
    """
    buckets = 1_000_000
    cut = int(round(fraction * buckets))

    def sampled(col):
        return F.pmod(F.xxhash64(F.col(col), F.lit(seed)), F.lit(buckets)) < cut
    acc = accounts.filter(sampled("c_custkey")).select(
        "c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"))
    totals = order_totals(current_orders(order_headers.filter(sampled("o_custkey")), columns=PROFILE_COLUMNS))
    prof = acc.join(totals, acc["c_custkey"] == totals["o_custkey"]).withColumn(
        "days", days_between(F.col("last_order_date"), F.lit(params.as_of)))
    g = prof.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("days") > params.churn_days, 1)).alias("k"))
    p = F.col("k") / F.col("n")
    z2n = F.lit(z * z) / F.col("n")
    centre = (p + z2n / 2) / (1 + z2n)
    half = F.lit(z) * F.sqrt(p * (1 - p) / F.col("n") + z2n / (4 * F.col("n"))) / (1 + z2n)
    return g.select(
        "c_mktsegment", F.col("n").cast("bigint").alias("sampled_buyers"),
        F.col("k").cast("bigint").alias("sampled_churned"),
        (p * 100).cast("double").alias("churn_rate_pct_est"),
        (F.greatest(centre - half, F.lit(0.0)) * 100).cast("double").alias("ci_low_pct"),
        (F.least(centre + half, F.lit(1.0)) * 100).cast("double").alias("ci_high_pct"),
        F.lit(float(fraction)).alias("sample_fraction"),
    ).orderBy(F.asc_nulls_first("c_mktsegment"))


def wilson_interval(k: int, n: int, z: float = 1.96):
    """The Wilson score interval of ``k`` successes out of ``n`` (Python side)."""
    p = k / n
    z2n = z * z / n
    centre = (p + z2n / 2) / (1 + z2n)
    half = z * math.sqrt(p * (1 - p) / n + z2n / (4 * n)) / (1 + z2n)
    return max(centre - half, 0.0), min(centre + half, 1.0)
