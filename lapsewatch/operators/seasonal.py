"""Months in which a segment's revenue leaves its own trend and yearly pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_segment
from lapsewatch.params import as_date

#: Spread of a normal distribution over its median absolute deviation.
NORMAL = 1.4826
#: A segment whose median deviation is below this has no scores.
LEAST_SPREAD = 0.001


def monthly_revenue(orders: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Revenue per segment and month, from a segment's first month with orders to the last month ended by ``as_of``.

    Orders are summed per account and month before they meet the accounts.
    """
    end = F.lit(as_date(as_of))
    last = F.when(F.last_day(end) == end, F.trunc(end, "month")).otherwise(F.add_months(F.trunc(end, "month"), -1))
    sums = (orders.filter(F.col("o_orderdate").isNotNull()).groupBy("o_custkey", F.trunc("o_orderdate", "month").alias("month"))
            .agg(F.sum("o_totalprice").cast("decimal(38,2)").alias("revenue")).filter(F.col("month") <= last))
    known = accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"))
    found = (sums.join(known, F.col("o_custkey") == F.col("c_custkey")).groupBy("c_mktsegment", "month")
             .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    months = found.groupBy("c_mktsegment").agg(F.min("month").alias("_first")).select(
        "c_mktsegment", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month"))
    same = months["c_mktsegment"].eqNullSafe(found["c_mktsegment"]) & (months["month"] == found["month"])
    return months.join(found, same, "left").select(
        months["c_mktsegment"], months["month"], F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def seasonal_segment_anomalies(monthly: DataFrame, limit: float = 3.5) -> DataFrame:
    """Tell months whose revenue is out of line from ordinary ones.

    The logarithm of revenue is taken apart: the trend is its median over
    thirteen months, the season the median distance from the trend in the same
    month of all years, and the rest is measured by the segment's median rest.
    Medians keep one odd month from hiding itself or marking its neighbours.
    The windows hold one row per month of a segment.
    """
    segment = Window.partitionBy("c_mktsegment")
    logged = monthly.withColumn("_x", F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))))
    near = logged.withColumn("_near", F.sort_array(F.collect_list("_x").over(segment.orderBy("month").rowsBetween(-6, 6))))
    size = F.size("_near")
    middle = F.col("_near")[((size - 1) / 2).cast("int")] + F.col("_near")[(size / 2).cast("int")]
    trended = near.withColumn("_trend", middle / 2)
    seasonal = trended.withColumn("_season", F.median(F.col("_x") - F.col("_trend")).over(Window.partitionBy("c_mktsegment", F.month("month"))))
    rest = seasonal.withColumn("_rest", F.col("_x") - F.col("_trend") - F.col("_season"))
    spread = rest.withColumn("_spread", F.median(F.abs("_rest")).over(segment))
    score = F.when(F.col("_spread") >= LEAST_SPREAD, F.round(F.col("_rest") / (NORMAL * F.col("_spread")), 4))
    return spread.withColumn("score", score).select(
        "c_mktsegment", "month", "revenue", F.round(F.expm1(F.col("_trend") + F.col("_season")), 2).alias("expected_revenue"), "score",
        F.when(F.col("score") > limit, "high").when(F.col("score") < -limit, "low").alias("anomaly"))
