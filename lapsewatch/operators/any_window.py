"""Count active accounts over any range of dates from stored daily summaries.

A day's summary is a sketch of the accounts that bought on it.  Sketches merge
without counting an account twice, and each has a size of its own limit, so a
question about a year reads a year of sketches instead of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has two to this power of counters, which makes the standard error 0.8%.
COUNTERS = 14
#: Lengths in days of the windows that end with each report date.
DAYS = (7, 30, 90, 300)


def save_daily_summaries(orders: DataFrame, path: str) -> None:
    """Write one sketch of the buying accounts for every order date of the current ``orders``.

    Accounts are reduced within each task first, so a day with very many orders
    is no burden for one.
    """
    some = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    some.groupBy("o_orderdate").agg(F.hll_sketch_agg("o_custkey", COUNTERS).alias("accounts")).write.mode("overwrite").parquet(path)


def report_windows(schedule: DataFrame, days: tuple[int, ...] = DAYS) -> DataFrame:
    """The ``days`` days that end with each report date."""
    length = F.explode(F.array(*map(F.lit, days)))
    dates = schedule.filter(F.col("as_of").isNotNull()).select(F.col("as_of").alias("to_date"), length.alias("_days"))
    return dates.select(F.date_add("to_date", 1 - F.col("_days")).alias("from_date"), "to_date").distinct()


def active_accounts(summaries: DataFrame, windows: DataFrame) -> DataFrame:
    """The number of accounts that bought between ``from_date`` and ``to_date``, both included, for each distinct window.

    ``summaries`` are those that ``save_daily_summaries`` wrote.  A window
    without orders, or one that ends before it begins, has 0.
    """
    windows = windows.select("from_date", "to_date").distinct()
    days = windows.filter("from_date <= to_date").withColumn("o_orderdate", F.explode(F.sequence("from_date", "to_date")))
    found = (days.join(summaries, "o_orderdate").groupBy("from_date", "to_date")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("active_accounts")))
    return windows.join(found, ["from_date", "to_date"], "left").select(
        "from_date", "to_date", F.coalesce("active_accounts", F.lit(0)).cast("bigint").alias("active_accounts"))
