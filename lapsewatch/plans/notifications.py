"""The message that announces each scheduled report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import run_labels
from lapsewatch.operators.alerts import alert_digest

SUBJECT = "Churn Risk Report - "
COLUMNS = "run_id string, subject string, generated string, alert_count bigint, alert_status string"


def report_notifications(schedule: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per scheduled run: subject, date label and alert status of its report date.

    ``alerts`` holds the alerts of every report date, all-clear rows included.
    """
    labels = run_labels("scheduled_at")
    return schedule.join(alert_digest(alerts, "as_of"), "as_of").select(
        "run_id", F.concat(F.lit(SUBJECT), labels["date_label"]).alias("subject"),
        F.concat(F.lit("Generated: "), labels["generated"]).alias("generated"),
        "alert_count", F.col("digest").alias("alert_status"))


def save_notifications(messages: DataFrame, path: str) -> DataFrame:
    """Save one message per run, replacing those of the same runs, and return all saved ones."""
    (messages.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id").parquet(path))
    return messages.sparkSession.read.schema(COLUMNS).parquet(path).select("run_id", "subject", "generated",
                                                                          "alert_count", "alert_status")
