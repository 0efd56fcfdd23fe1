"""Apply the account change feed to the account table as changes arrive.

Each row of the account table carries the stamp (``last_changed_at``,
``last_change_id``) of the change that set it and a ``deleted`` flag: a delete
leaves a tombstone, so a change that arrives late with an older stamp cannot
bring the account back.  Each micro-batch adds the latest change per key, and
the table shows the row with the latest stamp (snapshot rows carry no stamp, so
any change beats them).  Changes sent again therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.changes import UPSERT_COLUMNS, VALUE_COLUMNS, last_changes
from lapsewatch.sources.steps import last_step, read_steps, save_step
from lapsewatch.streaming.common import run_to_end

SCHEMA = ("c_custkey bigint, c_name string, c_mktsegment string, c_nationkey int, c_acctbal decimal(12,2), "
          "last_change_id bigint, last_changed_at timestamp_ntz, deleted boolean")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per account, the row with the latest stamp; rows without one come first."""
    stamp = F.struct(F.coalesce(F.col("last_changed_at"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
                     F.coalesce(F.col("last_change_id"), F.lit(-(2 ** 62))))
    cols = [c for c in rows.columns if c != "c_custkey"]
    return (rows.groupBy("c_custkey").agg(F.max_by(F.struct(*cols), stamp).alias("v"))
            .select("c_custkey", "v.*"))


class AccountTable:
    """The account table under ``root``, one step for the snapshot and one for each set of changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/accounts"

    def initialise(self, accounts: DataFrame) -> None:
        """Seed the table with the snapshot unless it already exists."""
        save_step(accounts.select(
            "c_custkey", *VALUE_COLUMNS,
            F.lit(None).cast("bigint").alias("last_change_id"),
            F.lit(None).cast("timestamp_ntz").alias("last_changed_at"),
            F.lit(False).alias("deleted")), self.path, -1)

    def merge(self, changes: DataFrame, step: int | None = None) -> None:
        """Apply a set of changes as ``step`` (else as the next one)."""
        if step is None:
            step = last_step(self.spark, self.path) + 1
        save_step(last_changes(changes).withColumn("deleted", F.col("op") == "D").drop("op"), self.path, step)

    def current(self) -> DataFrame:
        return latest_rows(read_steps(self.spark, self.path, SCHEMA)).filter(~F.col("deleted")).select(*UPSERT_COLUMNS)


def streaming_account_upsert(accounts: DataFrame, changes_stream: DataFrame, root: str,
                             stop_after_batches: int | None = None) -> DataFrame:
    """Run the change feed stream to the end of the available input and return
    the account table."""
    table = AccountTable(accounts.sparkSession, root)
    table.initialise(accounts)
    run_to_end(changes_stream, table.merge, f"{root.rstrip('/')}/_checkpoint", stop_after_batches)
    return table.current()
