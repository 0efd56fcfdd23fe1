"""Churn summaries: by segment, nation and risk tier, ranked lists, rates.

All summaries start from churned customers (one row per customer), group
with map-side partial aggregation and finish with exact rounding.  Shares of
a total use a window over the already-aggregated group rows only (a handful
of segments or tiers), never over customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import mean, percent
from lapsewatch.functions.tiers import HIGH, LOW, MEDIUM
from lapsewatch.operators.profile import churned, with_risk_tier
from lapsewatch.params import ChurnParams, as_date

SUMMARY_METRICS = ("churned_customers", "revenue_at_risk", "avg_customer_value",
                   "avg_days_silent", "pct_of_total_risk")

MONEY = "decimal(38,2)"


def _summary_sums(churned_rows: DataFrame, keys) -> DataFrame:
    return churned_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum("total_revenue").cast(MONEY).alias("revenue_at_risk"),
        F.count("total_revenue").alias("_valued"),
        F.sum("days_since_last_order").alias("_days"),
    )


def finish_summary(sums: DataFrame, keys, share_over=()) -> DataFrame:
    """Turn per-group sums into the report metrics.

    ``sums`` has ``churned_customers``, ``revenue_at_risk``, ``_valued``
    (customers with a revenue) and ``_days`` (summed silence).  The share is
    taken within ``share_over`` (empty: over all rows).
    """
    total = F.sum("revenue_at_risk").over(Window.partitionBy(*share_over))
    return sums.select(
        *keys,
        F.col("churned_customers").cast("bigint").alias("churned_customers"),
        F.col("revenue_at_risk"),
        mean("revenue_at_risk", "_valued", 2, out=MONEY).alias("avg_customer_value"),
        mean("_days", "churned_customers", 0, value_scale=0, out="bigint").alias("avg_days_silent"),
        percent("revenue_at_risk", total).alias("pct_of_total_risk"),
    )


def churn_summary(churned_rows: DataFrame, key: str) -> DataFrame:
    """The churn summary grouped by ``key`` (null is one group), unordered."""
    return finish_summary(_summary_sums(churned_rows, [key]), [key])


def order_summary(summary: DataFrame, key: str = "c_mktsegment") -> DataFrame:
    """Revenue at risk descending (null first), then the key."""
    return summary.orderBy(F.desc_nulls_first("revenue_at_risk"), F.asc_nulls_first(key))


def segment_churn_summary(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Per segment: churned customers, revenue at risk, mean value and silence,
    and share of all revenue at risk; sorted by revenue at risk."""
    return order_summary(churn_summary(churned(profile, params), "c_mktsegment"))


def churn_by_nation(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """The segment churn summary grouped by nation instead of segment.

    ``profile`` must carry ``c_nationkey``.
    """
    return order_summary(churn_summary(churned(profile, params), "c_nationkey"), "c_nationkey")


def tier_cells(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned customers aggregated per segment and tier, with the sums the
    segment summary needs (``_valued`` customers with revenue, ``_days``
    summed silence).  One pass over the profile feeds both the summary and
    the tier breakdown."""
    tiered = with_risk_tier(churned(profile, params), params)
    return tiered.groupBy("c_mktsegment", "churn_risk_tier").agg(
        F.count(F.lit(1)).alias("churned_customers"),
        F.sum("total_revenue").cast(MONEY).alias("revenue_at_risk"),
        F.count("total_revenue").alias("_valued"),
        F.sum("days_since_last_order").alias("_days"))


def summary_from_cells(cells: DataFrame) -> DataFrame:
    """The segment churn summary from tier cells, sorted."""
    sums = cells.groupBy("c_mktsegment").agg(
        F.sum("churned_customers").alias("churned_customers"),
        F.sum("revenue_at_risk").cast(MONEY).alias("revenue_at_risk"),
        F.sum("_valued").alias("_valued"), F.sum("_days").alias("_days"))
    return order_summary(finish_summary(sums, ["c_mktsegment"]))


def breakdown_from_cells(cells: DataFrame) -> DataFrame:
    """The risk tier breakdown from tier cells, sorted."""
    return order_tiers(cells.select("c_mktsegment", "churn_risk_tier",
                                    F.col("churned_customers").cast("bigint").alias("customers"),
                                    "revenue_at_risk"))


def tier_sums(tiered: DataFrame) -> DataFrame:
    return tiered.groupBy("c_mktsegment", "churn_risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_revenue").cast(MONEY).alias("revenue_at_risk"))


def order_tiers(df: DataFrame) -> DataFrame:
    return df.orderBy(F.asc_nulls_last("c_mktsegment"), F.asc("churn_risk_tier"))


def risk_tier_breakdown(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned customers and revenue at risk per segment and risk tier."""
    tiered = with_risk_tier(churned(profile, params), params)
    return order_tiers(tier_sums(tiered).select(
        "c_mktsegment", "churn_risk_tier", F.col("customers").cast("bigint"), "revenue_at_risk"))


def churned_customer_tiers(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Every churned customer with its risk tier, for retention follow-up."""
    return with_risk_tier(churned(profile, params), params).select(
        "c_custkey", "c_name", "c_mktsegment", "total_orders", "total_revenue",
        "last_order_date", "days_since_last_order", "churn_risk_tier")


def segment_tier_matrix(breakdown: DataFrame) -> DataFrame:
    """The tier breakdown pivoted to one row per segment.

    Empty cells give 0 customers and 0.00 revenue; a cell that exists with
    null revenue keeps null.  The tier values are fixed, so the pivot needs no
    extra pass to discover them.
    """
    piv = (breakdown.groupBy("c_mktsegment")
           .pivot("churn_risk_tier", [HIGH, MEDIUM, LOW])
           .agg(F.first("customers").alias("c"), F.first("revenue_at_risk").alias("r"),
                F.count(F.lit(1)).alias("n")))
    cols = [F.col("c_mktsegment")]
    for tier in (HIGH, MEDIUM, LOW):
        cols.append(F.coalesce(F.col(f"{tier}_c"), F.lit(0)).cast("bigint").alias(f"{tier.lower()}_customers"))
    for tier in (HIGH, MEDIUM, LOW):
        present = F.col(f"{tier}_n") > 0
        rev = F.when(present, F.col(f"{tier}_r")).otherwise(F.lit(0).cast(MONEY)).cast(MONEY)
        cols.append(rev.alias(f"{tier.lower()}_revenue"))
    return piv.select(*cols).orderBy(F.asc_nulls_last("c_mktsegment"))


def churn_rollup(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Cells per segment and tier, a subtotal per segment and a grand total.

    ``level`` tells the rows apart ('cell', 'segment', 'total'), so a null
    segment stays a group of its own.  Subtotals and the total are summed from
    the small cell table; the total is a global aggregate, which yields its
    one row (0 customers, null revenue) even when nothing is churned.
    """
    tiered = with_risk_tier(churned(profile, params), params)
    cells = tier_sums(tiered).withColumn("_valued", F.col("revenue_at_risk").isNotNull().cast("int"))
    cell_rows = cells.select(F.lit("cell").alias("level"), "c_mktsegment", "churn_risk_tier",
                             "customers", "revenue_at_risk")
    seg_rows = cells.groupBy("c_mktsegment").agg(
        F.sum("customers").alias("customers"),
        F.sum("revenue_at_risk").cast(MONEY).alias("revenue_at_risk"),
    ).select(F.lit("segment").alias("level"), "c_mktsegment",
             F.lit(None).cast("string").alias("churn_risk_tier"), "customers", "revenue_at_risk")
    total_row = cells.agg(
        F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
        F.sum("revenue_at_risk").cast(MONEY).alias("revenue_at_risk"),
    ).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("c_mktsegment"),
             F.lit(None).cast("string").alias("churn_risk_tier"), "customers", "revenue_at_risk")
    out = cell_rows.unionByName(seg_rows).unionByName(total_row)
    return out.select("level", "c_mktsegment", "churn_risk_tier",
                      F.col("customers").cast("bigint").alias("customers"),
                      F.col("revenue_at_risk").cast(MONEY).alias("revenue_at_risk")).orderBy(
        F.asc_nulls_last("c_mktsegment"), F.asc_nulls_last("churn_risk_tier"), "level")


def churn_rate_by_segment(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned customers over customers who ever ordered, per segment."""
    base = profile.filter(F.col("total_orders") >= 1)
    is_churned = F.col("days_since_last_order") > params.churn_days
    sums = base.groupBy("c_mktsegment").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(is_churned, F.lit(1))).alias("churned_customers"))
    return sums.select(
        "c_mktsegment", F.col("buyers").cast("bigint"), F.col("churned_customers").cast("bigint"),
        percent("churned_customers", "buyers", part_scale=0).alias("churn_rate_pct"),
    ).orderBy(F.asc_nulls_first("c_mktsegment"))


DEFAULT_SWEEP = (90, 180, 270, 300, 365, 540, 730)


def churn_threshold_sweep(profile: DataFrame, thresholds=DEFAULT_SWEEP) -> DataFrame:
    """Churned customers and revenue at risk for each silence threshold.

    Customers are first reduced to one row per distinct silence value (a
    calendar-bounded set), then each such row is expanded to the thresholds
    it exceeds; no customer row is ever paired with the threshold list.
    """
    spark = profile.sparkSession
    by_days = (profile.filter((F.col("total_orders") >= 1) & F.col("days_since_last_order").isNotNull())
               .groupBy("days_since_last_order")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("total_revenue").cast(MONEY).alias("rev"),
                    F.count("total_revenue").alias("valued")))
    ts = F.array(*[F.lit(int(t)) for t in thresholds])
    exploded = by_days.select(
        F.explode(F.filter(ts, lambda t: F.col("days_since_last_order") > t)).alias("churn_days"),
        "n", "rev", "valued")
    sums = exploded.groupBy("churn_days").agg(
        F.sum("n").alias("n"), F.sum("rev").cast(MONEY).alias("rev"), F.sum("valued").alias("valued"))
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "churn_days int")
    out = grid.join(sums, "churn_days", "left")
    return out.select(
        F.col("churn_days").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("churned_customers"),
        F.when(F.col("valued") > 0, F.col("rev")).cast(MONEY).alias("revenue_at_risk"),
    ).orderBy("churn_days")


def lapsed_customers(profile: DataFrame, lapsed_before, k: int = 20) -> DataFrame:
    """The ``k`` most valuable customers with no order since ``lapsed_before``.

    Customers without any (dated) order qualify.  Null revenue ranks first,
    ties go to the smaller key.  ``orderBy`` + ``limit`` plans as a
    distributed top-k (each task keeps its best ``k``).
    """
    cutoff = as_date(lapsed_before)
    last = F.col("last_order_date")
    return (profile.filter((last < F.lit(cutoff)) | last.isNull())
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc("c_custkey"))
            .limit(k)
            .select("c_custkey", "c_name", "c_mktsegment", "last_order_date", "total_orders", "total_revenue"))


def silent_customers(profile: DataFrame, params: ChurnParams, k: int | None = None) -> DataFrame:
    """The ``k`` most valuable churned customers (null revenue first)."""
    k = params.top_k if k is None else k
    return (churned(profile, params)
            .orderBy(F.desc_nulls_first("total_revenue"), F.asc("c_custkey"))
            .limit(k)
            .select("c_custkey", "c_name", "c_mktsegment", "total_orders", "total_revenue",
                    "last_order_date", "first_order_date", "days_since_last_order"))


def top_churned_per_segment(profile: DataFrame, params: ChurnParams, k: int = 5) -> DataFrame:
    """The ``k`` most valuable churned customers within each segment.

    A ``row_number() <= k`` filter lets Spark insert a partial per-segment
    limit before the shuffle, so each task sends at most ``k`` rows per
    segment and the final ranking never sees a whole segment.
    """
    w = Window.partitionBy("c_mktsegment").orderBy(F.desc_nulls_first("total_revenue"), F.asc("c_custkey"))
    ranked = churned(profile, params).withColumn("rank", F.row_number().over(w))
    return (ranked.filter(F.col("rank") <= k)
            .select("c_mktsegment", F.col("rank").cast("int"), "c_custkey", "c_name",
                    "total_revenue", "days_since_last_order")
            .orderBy(F.asc_nulls_first("c_mktsegment"), "rank"))


def revenue_at_risk_by_status(profile: DataFrame, orders: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned customers' orders split by segment and order status."""
    ch = churned(profile, params).select("c_custkey", "c_mktsegment")
    # One row per customer and status meets the churned accounts, however many orders a customer has.
    by_status = (orders.filter(F.col("o_custkey").isNotNull()).groupBy("o_custkey", "o_orderstatus")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").cast(MONEY).alias("rev")))
    return (by_status.join(ch, F.col("o_custkey") == F.col("c_custkey")).groupBy("c_mktsegment", "o_orderstatus")
            .agg(F.sum("n").cast("bigint").alias("orders"), F.sum("rev").cast(MONEY).alias("revenue"))
            .orderBy(F.asc_nulls_first("c_mktsegment"), F.asc_nulls_first("o_orderstatus")))


def tier_distribution(breakdown: DataFrame) -> DataFrame:
    """Each tier's share of churned customers and of revenue at risk."""
    sums = breakdown.groupBy("churn_risk_tier").agg(
        F.sum("customers").alias("customers"),
        F.sum("revenue_at_risk").cast(MONEY).alias("revenue_at_risk"))
    all_customers = F.sum("customers").over(Window.partitionBy())
    all_revenue = F.sum("revenue_at_risk").over(Window.partitionBy())
    return sums.select(
        "churn_risk_tier", F.col("customers").cast("bigint"), "revenue_at_risk",
        percent("customers", all_customers, part_scale=0).alias("pct_of_customers"),
        percent("revenue_at_risk", all_revenue).alias("pct_of_revenue"),
    ).orderBy("churn_risk_tier")
