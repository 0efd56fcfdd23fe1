"""The customer profile and the churned customers.

The profile is one row per account: order count, exact lifetime revenue,
first and last order date and days of silence at the report date.  Orders
are aggregated per customer *before* the join with the accounts, so the
shuffle carries one partial row per customer and map task instead of every
order, and a very active customer is combined map-side rather than landing
whole in one task.  The join keeps accounts without orders (count 0, null
revenue), which requires ``c_custkey`` to be unique in the accounts table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import days_between
from lapsewatch.functions.text import normalize_segment
from lapsewatch.functions.tiers import risk_tier
from lapsewatch.params import ChurnParams, as_date

PROFILE_COLUMNS = ("c_custkey", "c_name", "c_mktsegment", "total_orders", "total_revenue",
                   "first_order_date", "last_order_date", "days_since_last_order")


def order_totals(orders: DataFrame) -> DataFrame:
    """Per customer key: order count, exact revenue, first and last order date."""
    return (orders.filter(F.col("o_custkey").isNotNull())
            .groupBy("o_custkey")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("o_totalprice").cast("decimal(38,2)").alias("total_revenue"),
                 F.min("o_orderdate").alias("first_order_date"),
                 F.max("o_orderdate").alias("last_order_date")))


def customer_profile(accounts: DataFrame, orders: DataFrame, as_of, extra=()) -> DataFrame:
    """One row per account with recency, order count and lifetime revenue.

    ``orders`` are current orders (one row per order key).  Orders whose
    customer is null or unknown belong to no row.  ``days_since_last_order``
    is negative when the last order is after ``as_of`` and null without a
    dated order.  ``extra`` names account columns to carry along.
    """
    as_of = as_date(as_of)
    acc = accounts.select("c_custkey", "c_name",
                          normalize_segment("c_mktsegment").alias("c_mktsegment"), *extra)
    totals = order_totals(orders)
    joined = acc.join(totals, acc["c_custkey"] == totals["o_custkey"], "left")
    return joined.select(
        "c_custkey", "c_name", "c_mktsegment",
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_revenue", "first_order_date", "last_order_date",
        days_between(F.col("last_order_date"), F.lit(as_of)).alias("days_since_last_order"),
        *extra,
    )


def churned(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Past buyers silent for more than ``churn_days`` (strict).

    An order after the report date makes the silence negative, so that
    customer is not churned; a customer without a dated order never is.
    """
    return profile.filter((F.col("total_orders") >= 1)
                          & (F.col("days_since_last_order") > params.churn_days))


def with_risk_tier(churned_profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned customers with their ``churn_risk_tier``."""
    return churned_profile.withColumn(
        "churn_risk_tier", risk_tier("days_since_last_order", "total_revenue", params))
