"""A Spark session configured for the churn jobs.

Settings that matter at scale: adaptive query execution (coalesces small
shuffle partitions, switches joins to broadcast when a side turns out small
at run time, splits skewed join partitions), UTC session time zone (dates
and timestamps are wall-clock values), and no web UI for batch runs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lapsewatch", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above.

    ``shuffle_partitions`` should be sized so one partition of the largest
    shuffle (the orders by order key) fits comfortably in a task's memory;
    AQE then merges the partitions that turn out small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
