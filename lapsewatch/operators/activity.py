"""Buying activity over time: daily and monthly actives, segment revenue
trends, cohort retention and order rhythm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import percent
from lapsewatch.functions.text import normalize_segment

MONEY = "decimal(38,2)"


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("o_orderdate").isNotNull() & F.col("o_custkey").isNotNull())


def known_customer_months(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders and revenue per month of customers present in the accounts table,
    with the normalised segment.

    Orders are summed per customer and month before the join, so a customer
    with very many orders brings no more rows to it than there are months.
    """
    months = (_dated(orders).groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast(MONEY).alias("revenue")))
    acc = accounts.select(F.col("c_custkey").alias("o_custkey"), normalize_segment("c_mktsegment").alias("c_mktsegment"))
    return months.join(acc, "o_custkey")


def daily_active_customers(orders: DataFrame) -> DataFrame:
    """Per order day: distinct buying customers, orders and revenue."""
    return _dated(orders).groupBy("o_orderdate").agg(
        F.count_distinct("o_custkey").cast("bigint").alias("active_customers"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("o_totalprice").cast(MONEY).alias("revenue")).orderBy("o_orderdate")


def monthly_active_customers(orders: DataFrame) -> DataFrame:
    """Per calendar month: exact distinct buying customers and orders."""
    return (_dated(orders).withColumn("month", F.trunc("o_orderdate", "month"))
            .groupBy("month").agg(F.count_distinct("o_custkey").cast("bigint").alias("active_customers"),
                                  F.count(F.lit(1)).cast("bigint").alias("orders"))
            .orderBy("month"))


def monthly_segment_revenue(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Revenue per segment and month with the segment's running total.

    The running total is a window over the already-aggregated
    (segment, month) rows, bounded by the number of months.
    """
    g = (known_customer_months(orders, accounts).groupBy("c_mktsegment", "month")
         .agg(F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("c_mktsegment").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("cumulative_revenue",
                        F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY))).over(w).cast(MONEY)) \
            .orderBy(F.asc_nulls_first("c_mktsegment"), "month")


def monthly_cohort_retention(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Of the customers first buying in a month, how many buy in each later
    month up to the last month with orders (zero months included)."""
    active = known_customer_months(orders, accounts).select("o_custkey", "month")
    cohort_of = active.groupBy("o_custkey").agg(F.min("month").alias("cohort_month"))
    per_cell = (active.join(cohort_of, "o_custkey")
                .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_month = active.agg(F.max("month")).scalar()
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    j = grid.join(per_cell, ["cohort_month", "month"], "left")
    active_n = F.coalesce(F.col("active_customers"), F.lit(0))
    return j.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint"),
        active_n.cast("bigint").alias("active_customers"),
        percent(active_n, F.col("cohort_size"), part_scale=0).alias("retention_pct"),
    ).orderBy("cohort_month", "month_offset")


def order_gap_stats(orders: DataFrame) -> DataFrame:
    """Per repeat buyer: order days, mean, longest and latest gap in days.

    Orders are first reduced to distinct (customer, day) pairs, so the
    per-customer window holds at most one row per calendar day.
    """
    days = _dated(orders).select("o_custkey", "o_orderdate").distinct()
    w = Window.partitionBy("o_custkey").orderBy("o_orderdate")
    gaps = days.withColumn("gap", F.datediff("o_orderdate", F.lag("o_orderdate").over(w)))
    g = gaps.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("o_orderdate").alias("_first"), F.max("o_orderdate").alias("_last"),
        F.max("gap").alias("max_gap_days"),
        F.max_by("gap", "o_orderdate").alias("last_gap_days"))
    return g.filter(F.col("order_days") >= 2).select(
        "o_custkey", F.col("order_days").cast("bigint"),
        (F.datediff("_last", "_first") / (F.col("order_days") - 1)).cast("double").alias("mean_gap_days"),
        F.col("max_gap_days").cast("bigint"), F.col("last_gap_days").cast("bigint"))


def early_warning_customers(orders: DataFrame, profile: DataFrame, churn_days: int = 300,
                            ratio: float = 3.0, min_order_days: int = 3) -> DataFrame:
    """Buyers not yet churned whose current silence is more than ``ratio``
    times their own mean gap between order days (at least ``min_order_days``
    distinct order days), most valuable first: retention candidates before
    the fixed churn window flags them."""
    gaps = order_gap_stats(orders).filter(F.col("order_days") >= min_order_days)
    live = profile.filter((F.col("total_orders") >= 1) & F.col("days_since_last_order").between(0, churn_days))
    j = live.join(gaps, live["c_custkey"] == gaps["o_custkey"])
    silence_ratio = F.col("days_since_last_order") / F.col("mean_gap_days")
    return (j.filter(silence_ratio > ratio)
            .select("c_custkey", "c_mktsegment", "days_since_last_order", "mean_gap_days",
                    silence_ratio.cast("double").alias("silence_ratio"), "order_days", "total_revenue")
            .orderBy(F.desc_nulls_last("total_revenue"), "c_custkey"))
