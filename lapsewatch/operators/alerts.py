"""Segment alerts and the alert digest.

Two fixed rules run over the segment churn summary, in its row order:
a segment whose rounded share of revenue at risk is above
``share_threshold`` raises a ``risk_share`` alert, and one whose rounded mean
silence is above ``silence_threshold`` raises a ``silence`` alert (share
first within a segment).  When nothing fires, the result is one all-clear
row.  The summary has one row per segment, so every step here runs on a
handful of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.params import ChurnParams

ALL_CLEAR = "No anomalies detected. All segments within normal parameters."
ALERT_COLUMNS = ("alert_no", "c_mktsegment", "rule", "observed", "threshold", "message")
OBS = "decimal(10,2)"


def _threshold_text(value) -> str:
    d = Decimal(str(value))
    return str(int(d)) if d == d.to_integral_value() else format(d.normalize(), "f")


def segment_anomalies(summary: DataFrame, params: ChurnParams, partition_by=(), groups: DataFrame | None = None) -> DataFrame:
    """Alerts raised by a segment churn summary.

    ``summary`` has the columns of the segment churn summary.  With
    ``partition_by`` (for instance ``["as_of"]``) the rules run per group of
    rows and ``alert_no`` restarts in each group; every group with no alert
    gets its own all-clear row.  ``groups`` lists the groups where the summary
    may lack some.
    """
    keys = list(partition_by)
    seg_text = F.coalesce(F.col("c_mktsegment"), F.lit("NULL"))
    share_t = Decimal(str(params.share_threshold))
    silence_t = Decimal(str(params.silence_threshold))
    share_hit = F.when(
        F.col("pct_of_total_risk") > F.lit(share_t),
        F.struct(F.lit(1).alias("k"), F.lit("risk_share").alias("rule"),
                 F.col("pct_of_total_risk").cast(OBS).alias("observed"),
                 F.lit(share_t).cast(OBS).alias("threshold"),
                 F.format_string("ALERT: %s segment exceeds risk threshold at %s%% of total revenue at risk.",
                                 seg_text, F.col("pct_of_total_risk").cast("decimal(38,2)").cast("string"))
                 .alias("message")))
    silence_hit = F.when(
        F.col("avg_days_silent") > F.lit(silence_t),
        F.struct(F.lit(2).alias("k"), F.lit("silence").alias("rule"),
                 F.col("avg_days_silent").cast(OBS).alias("observed"),
                 F.lit(silence_t).cast(OBS).alias("threshold"),
                 F.format_string("ALERT: %s customers have been silent for %s days on average"
                                 " - exceeds %s day threshold.",
                                 seg_text, F.col("avg_days_silent").cast("string"),
                                 F.lit(_threshold_text(params.silence_threshold))).alias("message")))
    row_order = [F.desc_nulls_first("revenue_at_risk"), F.asc_nulls_first("c_mktsegment")]
    hits = (summary
            .withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*row_order)))
            .select(*keys, "_pos", "c_mktsegment",
                    F.explode(F.array_compact(F.array(share_hit, silence_hit))).alias("a")))
    numbered = hits.select(
        *keys,
        F.row_number().over(Window.partitionBy(*keys).orderBy("_pos", "a.k")).cast("bigint").alias("alert_no"),
        "c_mktsegment", "a.rule", "a.observed", "a.threshold", "a.message")
    clear_cols = [F.lit(1).cast("bigint").alias("alert_no"),
                  F.lit(None).cast("string").alias("c_mktsegment"),
                  F.lit("none").alias("rule"),
                  F.lit(None).cast(OBS).alias("observed"),
                  F.lit(None).cast(OBS).alias("threshold"),
                  F.lit(ALL_CLEAR).alias("message")]
    if keys:
        fired = numbered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        every = (summary if groups is None else groups).select(*keys).distinct()
        quiet = every.join(fired, keys, "left_anti").select(*keys, *clear_cols)
    else:
        # A global aggregate always yields one row, so an empty summary still
        # gets its all-clear row.
        quiet = numbered.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0).select(*clear_cols)
    out = numbered.unionByName(quiet)
    return out.orderBy(*keys, "alert_no")


def alert_digest(alerts: DataFrame, *keys: str) -> DataFrame:
    """One row (per ``keys``): the number of real alerts and all messages joined by
    newlines in alert order (the all-clear message alone when nothing fired)."""
    ordered = F.array_sort(F.collect_list(F.struct("alert_no", "message")))
    return alerts.groupBy(*keys).agg(
        F.count(F.when(F.col("rule") != "none", F.lit(1))).cast("bigint").alias("alert_count"),
        F.array_join(F.transform(ordered, lambda x: x["message"]), "\n").alias("digest"),
    )
