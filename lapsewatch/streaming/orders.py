"""Streaming jobs over the raw order feed.

Current orders: every micro-batch is reduced to the latest version of each
order key it holds and saved as a step; reading keeps the latest of all steps.

Totals: Spark's state store keeps the versions of each order.  An order that a
micro-batch touches counts ``+1`` with the values of its latest version and, if
it was there before, ``-1`` with those of the version that was the latest until
then; a repeat or an older version thus changes nothing.  Summed per customer
and order day, these changes are saved as a step, and the totals are the sums
over all steps.  No stored order is ever read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import days_between
from lapsewatch.functions.text import normalize_segment
from lapsewatch.operators.profile import churned
from lapsewatch.operators.segments import segment_churn_summary
from lapsewatch.params import ChurnParams
from lapsewatch.sources.incremental import loaded_orders, order_path
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.steps import read_steps, save_step
from lapsewatch.streaming.common import run_to_end

MONEY = "decimal(38,2)"
TOTALS_SCHEMA = "o_custkey bigint, o_orderdate date, orders bigint, priced bigint, revenue decimal(38,2)"


def _sums() -> list:
    return [F.sum("orders").cast("bigint").alias("orders"), F.sum("priced").cast("bigint").alias("priced"),
            F.sum("revenue").cast(MONEY).alias("revenue")]


def customer_days(rows: DataFrame) -> DataFrame:
    """Orders, priced orders and revenue per customer and order day."""
    return rows.groupBy("o_custkey", "o_orderdate").agg(*_sums()).filter("orders <> 0 or priced <> 0 or revenue <> 0")


def order_versions(stream: DataFrame) -> DataFrame:
    """The versions of each order, a handful at most, with the time of the micro-batch that brought them."""
    version = F.struct("ingested_at", "arrived", "o_custkey", "o_orderdate", "o_totalprice")
    return stream.withColumn("arrived", F.current_timestamp()).groupBy("o_orderkey").agg(F.collect_set(version).alias("versions"))


def order_changes(touched: DataFrame) -> DataFrame:
    """What the last micro-batch changed in the totals, given all ``versions`` of the orders it touched."""
    def counted(version: str, sign: int):
        price = F.col(f"{version}.o_totalprice")
        return F.struct(F.col(f"{version}.o_custkey").alias("o_custkey"), F.col(f"{version}.o_orderdate").alias("o_orderdate"),
                        F.lit(sign).cast("bigint").alias("orders"), F.when(price.isNull(), 0).otherwise(sign).cast("bigint").alias("priced"),
                        (F.coalesce(price, F.lit(0)) * sign).cast(MONEY).alias("revenue"))

    arrived = F.array_max(F.col("versions.arrived"))
    both = (touched.withColumn("_arrived", arrived)
            .select(F.array_max("versions").alias("new"), F.array_max(F.filter("versions", lambda v: v["arrived"] < F.col("_arrived"))).alias("old")))
    return both.select(F.inline(F.array_compact(F.array(counted("new", 1), F.when(F.col("old").isNotNull(), counted("old", -1))))))


def run_order_feed(stream: DataFrame, root: str, stop_after_batches: int | None = None) -> DataFrame:
    """Follow the order stream to the end of the available input and return the current orders."""
    def save(batch: DataFrame, epoch_id: int) -> None:
        save_step(current_orders(batch), order_path(root), epoch_id)

    run_to_end(stream, save, f"{root.rstrip('/')}/_checkpoint", stop_after_batches)
    return loaded_orders(stream.sparkSession, root)


def run_order_totals(stream: DataFrame, root: str, stop_after_batches: int | None = None) -> DataFrame:
    """Follow the order stream to the end of the available input and return the totals per customer and order day."""
    path = f"{root.rstrip('/')}/totals"

    def save(batch: DataFrame, epoch_id: int) -> None:
        save_step(customer_days(order_changes(batch)), path, epoch_id)

    run_to_end(order_versions(stream), save, f"{root.rstrip('/')}/_checkpoint", stop_after_batches, "update")
    return customer_days(read_steps(stream.sparkSession, path, TOTALS_SCHEMA))


def daily_totals(totals: DataFrame) -> DataFrame:
    """Orders and revenue per order day over the current orders."""
    return (totals.filter("o_orderdate is not null").groupBy("o_orderdate").agg(*_sums()).filter("orders > 0")
            .select("o_orderdate", "orders", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue")))


def customer_profile(totals: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """The customer profile from the totals."""
    live = (totals.filter("o_custkey is not null").groupBy("o_custkey")
            .agg(*_sums(), F.min("o_orderdate").alias("first_order_date"), F.max("o_orderdate").alias("last_order_date")))
    acc = accounts.select("c_custkey", "c_name", normalize_segment("c_mktsegment").alias("c_mktsegment"))
    return acc.join(live, acc["c_custkey"] == live["o_custkey"], "left").select(
        "c_custkey", "c_name", "c_mktsegment",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.when(F.col("priced") > 0, F.col("revenue")).alias("total_revenue"),
        "first_order_date", "last_order_date",
        days_between(F.col("last_order_date"), F.lit(as_of)).alias("days_since_last_order"))


def churn_summary(totals: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """The segment churn summary from the totals of the feed."""
    return segment_churn_summary(churned(customer_profile(totals, accounts, params.as_of), params), params)
