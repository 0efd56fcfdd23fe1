"""Load raw orders batch by batch into a current-order table.

A step takes the next load batches in increasing ``batch_no``, keeps each
key's latest version among them and adds those rows to the table together with
the number of its last batch.  The table shows the latest version of each key,
whichever step brought it, so loading several batches in one step gives the
same table as loading them one at a time; ``batches_per_step`` trades step
count for step size.  A restart goes on after the last recorded batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.orders import ORDER_COLUMNS, current_orders
from lapsewatch.sources.steps import last_step, read_steps, save_step

ORDER_SCHEMA = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice decimal(15,2), "
                "o_orderdate date, ingested_at timestamp_ntz, batch_no int")


def order_path(root: str) -> str:
    return f"{root.rstrip('/')}/orders"


def loaded_orders(spark: SparkSession, root: str) -> DataFrame:
    """The current orders loaded under ``root``: per order key, the row with the latest ``ingested_at``."""
    return current_orders(read_steps(spark, order_path(root), ORDER_SCHEMA))


def last_committed_batch(spark: SparkSession, root: str) -> int | None:
    return last_step(spark, order_path(root))


def incremental_order_load(order_headers: DataFrame, root: str, batches_per_step: int = 128,
                           max_steps: int | None = None) -> DataFrame:
    """Load every batch after the last recorded one into the table under
    ``root`` and return the table.  ``max_steps`` stops early (a later call
    resumes where this one stopped)."""
    done = last_committed_batch(order_headers.sparkSession, root)
    pending = order_headers.select("batch_no").distinct()
    if done is not None:
        pending = pending.filter(F.col("batch_no") > done)
    # Batch numbers are a short list of load runs; the driver only orders them.
    todo = sorted(r[0] for r in pending.collect() if r[0] is not None)
    steps = [todo[i:i + batches_per_step] for i in range(0, len(todo), batches_per_step)]
    for step in steps[:max_steps]:
        rows = order_headers.filter(F.col("batch_no").between(step[0], step[-1]))
        save_step(current_orders(rows.select(*ORDER_COLUMNS)), order_path(root), step[-1])
    return loaded_orders(order_headers.sparkSession, root)
