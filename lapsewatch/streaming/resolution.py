"""Orders of unknown accounts, held until the change feed brings the account.

Two streams are followed.  Of the orders, Spark's state store keeps each one's
first landed row, and those of accounts missing from the master are held.  Of
the changes, it keeps each account's earliest insert or update.  Both are sums
over single keys with partial aggregation, so neither repeated rows nor the
order in which changes arrive alter anything, and no account's orders are ever
gathered in one place.

Held orders are released in steps.  A released order is left alone from then
on, so each comes out once, also if the job was stopped in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.steps import last_step, read_steps, save_step
from lapsewatch.streaming.common import run_to_end

HELD = "o_orderkey bigint, o_custkey bigint, landed_at timestamp_ntz"
SUPPLIES = "c_custkey bigint, changed_at timestamp_ntz, change_id bigint"
RELEASED = f"{HELD}, outcome string, change_id bigint, released_at timestamp_ntz"


def first_landed(orders: DataFrame) -> DataFrame:
    """The account on each order's first landed row, and when that landed."""
    return orders.groupBy("o_orderkey").agg(F.min_by("o_custkey", "ingested_at").alias("o_custkey"), F.min("ingested_at").alias("landed_at"))


def supplies(changes: DataFrame) -> DataFrame:
    """The earliest insert or update of each account."""
    return (changes.filter(F.col("op").isin("I", "U")).groupBy("c_custkey").agg(F.min(F.struct("changed_at", "change_id")).alias("first"))
            .select("c_custkey", "first.changed_at", "first.change_id"))


def resolve(held: DataFrame, supplied: DataFrame, wait_days: int) -> DataFrame:
    """What became of each held order, given the earliest supply of each account.

    ``known``: the account was supplied by the time the order landed;
    ``resolved``: within ``wait_days`` after; ``unmatched``: not in time.
    """
    deadline = F.col("landed_at") + F.expr(f"interval {int(wait_days)} days")
    outcome = (F.when(F.col("changed_at") <= F.col("landed_at"), "known").when(F.col("changed_at") <= deadline, "resolved").otherwise("unmatched"))
    released = F.when(F.col("outcome") == "known", F.col("landed_at")).when(F.col("outcome") == "resolved", F.col("changed_at")).otherwise(deadline)
    return (held.join(supplied, F.col("o_custkey") == F.col("c_custkey"), "left").withColumn("outcome", outcome)
            .select("o_orderkey", "o_custkey", "landed_at", "outcome", F.when(F.col("outcome") != "unmatched", F.col("change_id")).alias("change_id"),
                    released.alias("released_at")))


def run_order_resolution(orders: DataFrame, changes: DataFrame, accounts: DataFrame, root: str, wait_days: int = 7,
                         until=None, stop_after_batches: int | None = None) -> DataFrame:
    """Follow both streams to the end of the available input, release held orders, and return all released so far.

    Orders without a supply in time are released as ``unmatched`` if their wait
    is over by ``until``, or all of them without it, as when the feeds have
    ended.  The others go on waiting for the next call.  Files of orders must
    arrive in the order their rows landed.
    """
    spark, root = accounts.sparkSession, root.rstrip("/")
    master = accounts.select(F.col("c_custkey").alias("o_custkey"))

    def hold(batch: DataFrame, epoch_id: int) -> None:
        unknown = batch.filter(F.col("o_custkey").isNotNull()).join(master, "o_custkey", "left_anti")
        save_step(unknown.select("o_orderkey", "o_custkey", "landed_at"), f"{root}/held", epoch_id)

    def supply(batch: DataFrame, epoch_id: int) -> None:
        save_step(batch, f"{root}/supplies", epoch_id)

    ended = [run_to_end(stream, handler, f"{root}/_checkpoint_{name}", stop_after_batches, "update")
             for name, stream, handler in (("orders", first_landed(orders), hold), ("changes", supplies(changes), supply))]
    if all(ended):
        # An order or account seen in several micro-batches was saved in each of them.
        held = read_steps(spark, f"{root}/held", HELD).drop("step").dropDuplicates(["o_orderkey"])
        supplied = supplies(read_steps(spark, f"{root}/supplies", SUPPLIES).withColumn("op", F.lit("I")))
        waiting = held.join(read_steps(spark, f"{root}/released", RELEASED).select("o_orderkey"), "o_orderkey", "left_anti")
        ready = resolve(waiting, supplied, wait_days)
        if until is not None:
            ready = ready.filter((F.col("outcome") != "unmatched") | (F.col("released_at") <= F.lit(str(until)).cast("timestamp_ntz")))
        last = last_step(spark, f"{root}/released")
        save_step(ready, f"{root}/released", 0 if last is None else last + 1)
    return read_steps(spark, f"{root}/released", RELEASED).drop("step")

