"""A report run end to end, and saved report snapshots.

A run computes the four report tables of one report date (segment summary,
tier breakdown, alerts, executive summary) from one shared profile and saves
each under ``<root>/<table>/run_id=<run_id>/``, the Hive-style partition
layout that ``spark.read.parquet(<root>/<table>)`` reads back with a
``run_id`` column and prunes by it.  Saving a run overwrites exactly that
run's partition (an empty table leaves an empty partition), so reruns
replace their own rows and never touch other runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import run_label
from lapsewatch.operators import alerts as alerts_op
from lapsewatch.operators import segments as seg_op
from lapsewatch.operators import summary as summary_op
from lapsewatch.operators.profile import customer_profile
from lapsewatch.params import ChurnParams
from lapsewatch.sources.locations import ensure_checkpoint_dir
from lapsewatch.sources.orders import PROFILE_COLUMNS, current_orders

REPORT_TABLES = ("segment_churn_summary", "risk_tier_breakdown", "segment_anomalies", "executive_summary")


def report_tables(accounts: DataFrame, order_headers: DataFrame, params: ChurnParams) -> dict[str, DataFrame]:
    """The four report tables of one report date.

    All derive from one small table that is saved, so they agree with each
    other and a later call reads its inputs afresh.
    """
    prof = customer_profile(accounts, current_orders(order_headers, columns=PROFILE_COLUMNS), params.as_of)
    # One pass over the profile yields the (segment, tier) cells; the four
    # report tables are a few rows each and derive from the saved cells.
    ensure_checkpoint_dir(accounts.sparkSession)
    cells = seg_op.tier_cells(prof, params).checkpoint()
    summary = seg_op.summary_from_cells(cells)
    breakdown = seg_op.breakdown_from_cells(cells)
    alerts = alerts_op.segment_anomalies(summary, params)
    execsum = summary_op.executive_summary(summary, breakdown, alerts)
    return {"segment_churn_summary": summary, "risk_tier_breakdown": breakdown,
            "segment_anomalies": alerts, "executive_summary": execsum}


def partition_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run_id={run_id}"


def save_run(tables: dict[str, DataFrame], root: str, run_id: str) -> None:
    """Save each table as the ``run_id`` partition of its dataset under ``root``,
    replacing what an earlier save of the same run wrote there.

    Report tables hold at most a few rows per segment and tier, so each is
    written as a single file.
    """
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(partition_path(root, name, run_id))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A saved report table with its ``run_id`` column, across all runs."""
    df = spark.read.option("basePath", f"{root.rstrip('/')}/{table}").parquet(f"{root.rstrip('/')}/{table}")
    return df.withColumn("run_id", F.col("run_id").cast("string"))


def read_run(spark: SparkSession, root: str, table: str, run_id: str) -> DataFrame:
    """One run's rows of a saved report table (reads only that partition)."""
    return spark.read.parquet(partition_path(root, table, run_id)).withColumn("run_id", F.lit(run_id))


def report_snapshot(accounts: DataFrame, order_headers: DataFrame, params: ChurnParams, run_id: str,
                    root: str) -> DataFrame:
    """Save one run's report tables and return, per table, the rows read back."""
    spark = accounts.sparkSession
    tables = report_tables(accounts, order_headers, params)
    save_run(tables, root, run_id)
    counts = [read_run(spark, root, name, run_id).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(run_id).alias("run_id"), F.lit(name).alias("table_name"),
                      F.col("row_count").cast("bigint"))
              for name in REPORT_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def weekly_churn_report(accounts: DataFrame, order_headers: DataFrame, params: ChurnParams,
                        started_at: dt.datetime, root: str) -> DataFrame:
    """The scheduled run: build the report of ``params.as_of``, save it under
    the run label of ``started_at`` and return the saved executive summary
    with its ``run_id``.  Inputs must already carry their declared schemas
    (reading them checks the required columns before anything is saved)."""
    spark = accounts.sparkSession
    run_id = run_label(started_at)
    save_run(report_tables(accounts, order_headers, params), root, run_id)
    execsum = read_run(spark, root, "executive_summary", run_id)
    return execsum.select("run_id", *summary_op.SUMMARY_COLUMNS)
