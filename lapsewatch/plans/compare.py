"""Compare the saved reports of two runs figure by figure."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lapsewatch.plans.report import REPORT_TABLES, read_run

MONEY = "decimal(38,2)"
FIGURE = ["table_name", "c_mktsegment", "item", "measure"]
# The column that tells rows of one segment apart.
ITEMS = {"risk_tier_breakdown": "churn_risk_tier", "segment_anomalies": "rule"}


def run_figures(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """All figures of one saved run: one row per table, segment, item and measure."""
    tables = []
    for name in REPORT_TABLES:
        rows = read_run(spark, root, name, run_id)
        measures = [f.name for f in rows.schema if isinstance(f.dataType, NumericType)]
        if name == "segment_anomalies":  # the threshold and the position say nothing about the customers
            rows, measures = rows.filter("rule <> 'none'"), ["observed"]
        segment = F.col("c_mktsegment") if "c_mktsegment" in rows.columns else F.lit(None).cast("string")
        item = F.col(ITEMS[name]) if name in ITEMS else F.lit(None).cast("string")
        figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast(MONEY).alias("value")) for m in measures])
        tables.append(rows.select(F.lit(name).alias("table_name"), segment.alias("c_mktsegment"), item.alias("item"),
                                  F.inline(figures)))
    return reduce(DataFrame.unionByName, tables)


def compare_runs(spark: SparkSession, root: str, run_a: str, run_b: str) -> DataFrame:
    """Every figure that either run has, with both values and the change from ``run_a`` to ``run_b``."""
    sides = (run_figures(spark, root, run_a).withColumn("side", F.lit("a"))
             .unionByName(run_figures(spark, root, run_b).withColumn("side", F.lit("b"))))
    zero = F.lit(0).cast(MONEY)
    return (sides.groupBy(*FIGURE)
            .agg(*[F.max(F.when(F.col("side") == s, F.col("value"))).alias(f"value_{s}") for s in "ab"])
            .withColumn("change", (F.coalesce("value_b", zero) - F.coalesce("value_a", zero)).cast(MONEY)))
