"""Produce and save the report of every scheduled run, restartably.

Every run of the schedule reports on its own date over the orders dated on
or before it.  All pending runs are computed in one pass over the orders by
the schedule history job (whose per-date tables are small), then saved in
chunks: each chunk writes its runs' partitions of the four report tables and
only then records the runs as complete.  A restart reads the completion
records, skips completed runs and recomputes the rest, overwriting any
partitions a stopped chunk left half written.  No run is recorded twice.
A table without rows for a run, such as the summary of a date on which no
account is churned, gets an empty partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators import summary as summary_op
from lapsewatch.params import ChurnParams
from lapsewatch.plans import history
from lapsewatch.plans.report import REPORT_TABLES, partition_path
from lapsewatch.sources.locations import ensure_checkpoint_dir

DONE = "_completed_runs"


def completed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs recorded as completely saved (run_id, as_of)."""
    path = f"{root.rstrip('/')}/{DONE}"
    try:
        return spark.read.parquet(path).select("run_id", "as_of")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], "run_id string, as_of date")
        raise


def _write_runs(df: DataFrame, root: str, table: str, runs: list[str]) -> None:
    """Save the rows of ``runs`` and nothing else under their partitions."""
    # A run's report rows are few, so each run's partition is one file.
    (df.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("run_id").parquet(f"{root}/{table}"))
    # The write above leaves partitions without new rows as they were.
    filled = {r["run_id"] for r in df.select("run_id").distinct().collect()}
    for run_id in runs:
        if run_id not in filled:
            df.drop("run_id").limit(0).coalesce(1).write.mode("overwrite").parquet(partition_path(root, table, run_id))


def schedule_tables(orders: DataFrame, accounts: DataFrame, schedule: history.Schedule,
                    params: ChurnParams) -> dict[str, DataFrame]:
    """The four report tables for every report date of ``schedule``, keyed by as_of."""
    # The per-date tier state is tiny; materialising it once cuts the lineage
    # back to the orders, so the four tables below never rescan them.
    state = history.tier_state(orders, accounts, schedule, params).checkpoint()
    series = history.series_from_state(state)
    tiers = history.tiers_from_state(state)
    alerts = history.weekly_alert_history(series, schedule.dates, params)
    execsum = summary_op.executive_summary(series, tiers, alerts, group_by=["as_of"])
    return {"segment_churn_summary": series, "risk_tier_breakdown": tiers,
            "segment_anomalies": alerts, "executive_summary": execsum}


def backfill(orders: DataFrame, accounts: DataFrame, report_schedule: DataFrame, root: str,
             params: ChurnParams = ChurnParams(), chunk_size: int = 64, stop_after_chunks: int | None = None) -> DataFrame:
    """Save every pending run of ``report_schedule`` under ``root``; return one
    row per scheduled run with its saved executive summary.

    ``stop_after_chunks`` ends the job early after that many chunks (to
    exercise restarts); a later call resumes.
    """
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    root = root.rstrip("/")
    runs = report_schedule.select("run_id", F.col("as_of").cast("date").alias("as_of")).distinct()
    pending = runs.join(completed_runs(spark, root), "run_id", "left_anti")
    # The schedule is a short list of runs; its pending part is brought to the
    # driver only to cut it into chunks.
    pending_runs = sorted((r["as_of"], r["run_id"]) for r in pending.collect())
    if pending_runs:
        sched = history.Schedule(pending.select("as_of"))
        tables = schedule_tables(orders, accounts, sched, params)
        chunks = [pending_runs[i:i + chunk_size] for i in range(0, len(pending_runs), chunk_size)]
        for n, chunk in enumerate(chunks):
            if stop_after_chunks is not None and n >= stop_after_chunks:
                break
            ids = spark.createDataFrame([(rid, d) for d, rid in chunk], "run_id string, as_of date")
            for name in REPORT_TABLES:
                _write_runs(tables[name].join(F.broadcast(ids), "as_of").drop("as_of"), root, name, [rid for _, rid in chunk])
            (ids.withColumn("completed_at", F.current_timestamp())
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("run_id").parquet(f"{root}/{DONE}"))
    saved = spark.read.parquet(f"{root}/executive_summary").withColumn("run_id", F.col("run_id").cast("string"))
    return (runs.join(completed_runs(spark, root).select("run_id"), "run_id")
            .join(saved, "run_id")
            .select("run_id", "as_of", *summary_op.SUMMARY_COLUMNS))
