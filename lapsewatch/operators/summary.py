"""The executive summary: the headline facts of one churn report in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.tiers import HIGH

MONEY = "decimal(38,2)"
SUMMARY_COLUMNS = ("churned_customers", "revenue_at_risk", "top_segment", "top_segment_pct",
                   "high_risk_customers", "high_risk_revenue", "alert_count")


def _facts(summary: DataFrame, breakdown: DataFrame, alerts: DataFrame, keys) -> DataFrame:
    """Stack the three small report tables into one, tagged by source."""
    seg = summary.select(
        *keys, F.lit("s").alias("_src"), "c_mktsegment",
        F.col("churned_customers").alias("_n"), F.col("revenue_at_risk").alias("_rev"),
        F.col("pct_of_total_risk").alias("_pct"), F.lit(None).cast("string").alias("_tag"))
    tiers = breakdown.select(
        *keys, F.lit("t").alias("_src"), "c_mktsegment",
        F.col("customers").alias("_n"), F.col("revenue_at_risk").alias("_rev"),
        F.lit(None).cast("decimal(5,2)").alias("_pct"), F.col("churn_risk_tier").alias("_tag"))
    al = alerts.select(
        *keys, F.lit("a").alias("_src"), "c_mktsegment",
        F.lit(None).cast("bigint").alias("_n"), F.lit(None).cast(MONEY).alias("_rev"),
        F.lit(None).cast("decimal(5,2)").alias("_pct"), F.col("rule").alias("_tag"))
    return seg.unionByName(tiers).unionByName(al)


def executive_summary(summary: DataFrame, breakdown: DataFrame, alerts: DataFrame,
                      group_by=()) -> DataFrame:
    """Totals, top segment, high-risk exposure and alert count.

    The top segment is the non-null segment with the largest revenue at risk,
    ties to the alphabetically first.  With ``group_by`` (for instance
    ``["as_of"]``) one row per group is returned instead of one row.
    """
    keys = list(group_by)
    facts = _facts(summary, breakdown, alerts, keys)
    is_seg = F.col("_src") == "s"
    is_high = (F.col("_src") == "t") & (F.col("_tag") == HIGH)
    candidate = is_seg & F.col("c_mktsegment").isNotNull()
    rank_key = F.struct(F.col("_rev").isNull(), -F.col("_rev"), F.col("c_mktsegment"))
    top = F.min_by(F.when(candidate, F.struct(F.col("c_mktsegment").alias("seg"), F.col("_pct").alias("pct"))),
                   F.when(candidate, rank_key))
    aggs = [
        F.coalesce(F.sum(F.when(is_seg, F.col("_n"))), F.lit(0)).cast("bigint").alias("churned_customers"),
        F.sum(F.when(is_seg, F.col("_rev"))).cast(MONEY).alias("revenue_at_risk"),
        top.alias("_top"),
        F.coalesce(F.sum(F.when(is_high, F.col("_n"))), F.lit(0)).cast("bigint").alias("high_risk_customers"),
        F.coalesce(F.sum(F.when(is_high, F.col("_rev"))), F.lit(0)).cast(MONEY).alias("high_risk_revenue"),
        F.count(F.when((F.col("_src") == "a") & (F.col("_tag") != "none"), F.lit(1))).cast("bigint")
        .alias("alert_count"),
    ]
    agg = facts.groupBy(*keys).agg(*aggs) if keys else facts.agg(*aggs)
    return agg.select(*keys, "churned_customers", "revenue_at_risk",
                      F.col("_top.seg").alias("top_segment"),
                      F.col("_top.pct").cast("decimal(5,2)").alias("top_segment_pct"),
                      "high_risk_customers", "high_risk_revenue", "alert_count")
