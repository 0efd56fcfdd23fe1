"""Raw order rows to current orders.

The order landing table receives every delivery of an order row: exact
repeats (re-deliveries) and corrections (the same order key landing again
later with changed values).  The *current* version of an order is its row
with the latest ``ingested_at``; rows of one key with equal ``ingested_at``
are copies, so the choice is deterministic.

``current_orders`` is one hash-partitioned aggregation on ``o_orderkey`` with
map-side partial aggregation, so repeats collapse before the shuffle and no
order key is ever large (a key holds a handful of versions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.tables import save_by_validity

ORDER_COLUMNS = ("o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice",
                 "o_orderdate", "ingested_at", "batch_no")
# The order columns the customer profile and churn summaries use.
PROFILE_COLUMNS = ("o_custkey", "o_totalprice", "o_orderdate")

_VALUE_COLUMNS = ORDER_COLUMNS[1:]

#: Order rows of one account that may meet the account in one place; those of larger buyers are divided.
ROWS_TOGETHER = 100_000


def current_orders(order_headers: DataFrame, with_versions: bool = False, columns=None) -> DataFrame:
    """One row per order key: the version with the latest ``ingested_at``.

    With ``with_versions`` a ``versions`` column counts the distinct
    ``ingested_at`` values of the key.  ``columns`` limits the carried value
    columns to those a query needs, so the scan reads only them.
    """
    values = _VALUE_COLUMNS if columns is None else tuple(c for c in _VALUE_COLUMNS if c in columns)
    # One max_by per column: rows of a key with equal ingested_at are copies,
    # so the columns agree, and fixed-width columns keep the aggregation
    # hash-based with map-side combining (a struct value would force a
    # sort-based aggregation).
    aggs = [F.max("ingested_at").alias("ingested_at") if c == "ingested_at"
            else F.max_by(c, "ingested_at").alias(c) for c in values]
    if with_versions:
        aggs.append(F.count_distinct("ingested_at").alias("versions"))
    out = order_headers.groupBy("o_orderkey").agg(*aggs)
    cols = ["o_orderkey", *values] + (["versions"] if with_versions else [])
    return out.select(*cols)


def known_at(order_headers: DataFrame, known_at_ts) -> DataFrame:
    """Only the rows that had landed by ``known_at_ts`` (inclusive), whatever the session's time zone.

    The filter is on a scan column, so it reaches the Parquet reader.
    """
    return order_headers.filter(F.col("ingested_at") <= F.lit(str(known_at_ts)).cast("timestamp_ntz"))


def large_buyers(order_headers: DataFrame) -> DataFrame:
    """Accounts with more than ``ROWS_TOGETHER`` order rows (``buyer``, null for
    rows without an account) and the number of ``parts`` to divide them into."""
    rows = order_headers.groupBy(F.col("o_custkey").alias("buyer")).count().filter(F.col("count") > ROWS_TOGETHER)
    return rows.select("buyer", F.ceil(F.col("count") / ROWS_TOGETHER).cast("int").alias("parts"))


def classify_orders(order_headers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current orders with ``versions``, ``valid`` and the first failing check.

    Checks, in order: ``null_customer``, ``unknown_customer`` (no account has
    the key), ``null_date``, ``null_price``.  Other statuses, zero prices and
    dates after any report date are valid.

    The orders of a large buyer are divided into parts, and its account is
    repeated for each of them, so that no task joins and sorts them all.
    """
    large = F.broadcast(large_buyers(order_headers))
    cur = current_orders(order_headers, with_versions=True)
    cur = (cur.join(large, cur["o_custkey"].eqNullSafe(large["buyer"]), "left")
           .withColumn("_part", F.coalesce(F.pmod(F.hash("o_orderkey"), "parts"), F.lit(0))))
    keys = accounts.select(F.col("c_custkey").alias("_known_key")).filter(F.col("_known_key").isNotNull())
    keys = (keys.join(large, keys["_known_key"].eqNullSafe(large["buyer"]), "left")
            .select("_known_key", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("_known_part")))
    joined = cur.join(keys, (cur["o_custkey"] == keys["_known_key"]) & (cur["_part"] == keys["_known_part"]), "left")
    reason = (F.when(F.col("o_custkey").isNull(), F.lit("null_customer"))
               .when(F.col("_known_key").isNull(), F.lit("unknown_customer"))
               .when(F.col("o_orderdate").isNull(), F.lit("null_date"))
               .when(F.col("o_totalprice").isNull(), F.lit("null_price")))
    return (joined.withColumn("reason", reason)
                  .withColumn("valid", F.col("reason").isNull())
                  .select(*ORDER_COLUMNS, "versions", "valid", "reason"))


def load_orders(order_headers: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Save the current orders under ``path``, valid ones apart from the
    quarantined ones with their reason, and return both read back."""
    return save_by_validity(classify_orders(order_headers, accounts), path)
