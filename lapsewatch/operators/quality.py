"""Data quality views of the raw tables: failed checks, repeats, late rows,
orphans and segment spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import clean_name, normalize_segment
from lapsewatch.sources.accounts import active_segment_codes

MONEY = "decimal(38,2)"
LATE_SECONDS = 7 * 24 * 3600


def is_late(max_seconds: int = LATE_SECONDS):
    """Row landed more than ``max_seconds`` after midnight of its order date."""
    due = F.col("o_orderdate").cast("timestamp_ntz") + F.expr(f"INTERVAL '{max_seconds}' SECOND")
    return F.col("o_orderdate").isNotNull() & (F.col("ingested_at").cast("timestamp_ntz") > due)


def segment_conformance(accounts: DataFrame, segment_ref: DataFrame) -> DataFrame:
    """Every raw segment spelling, its normalised form and whether it maps to
    an active, a retired or no reference code."""
    raw = accounts.groupBy("c_mktsegment").agg(F.count(F.lit(1)).alias("accounts"))
    ref = F.broadcast(segment_ref.select(F.col("segment_code").alias("mapped_code"), "active"))
    j = raw.withColumn("normalized", normalize_segment("c_mktsegment")).join(
        ref, F.col("normalized") == F.col("mapped_code"), "left")
    status = (F.when(F.col("mapped_code").isNull(), F.lit("unknown"))
               .when(F.col("active"), F.lit("active"))
               .otherwise(F.lit("retired")))
    return j.select(F.col("c_mktsegment").alias("raw_value"), "normalized",
                    F.col("accounts").cast("bigint"), "mapped_code", status.alias("status"))


def duplicate_orders(order_headers: DataFrame) -> DataFrame:
    """Order keys delivered more than once, with how their versions differ.

    A value "changed" when the key's rows hold more than one distinct value,
    null counting as a value of its own: either min and max differ, or some
    rows are null and some are not.
    """
    def changed(c):
        n = F.count(c)
        return ((F.min(c) != F.max(c)) | ((n > 0) & (n < F.count(F.lit(1))))).alias(f"_{c}")
    g = order_headers.groupBy("o_orderkey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ingested_at").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        changed("o_totalprice"), changed("o_orderstatus"))
    return g.filter(F.col("rows") > 1).select(
        "o_orderkey", F.col("rows").cast("bigint"), F.col("versions").cast("bigint"),
        "first_ingested_at", "last_ingested_at",
        F.coalesce(F.col("_o_totalprice"), F.lit(False)).alias("price_changed"),
        F.coalesce(F.col("_o_orderstatus"), F.lit(False)).alias("status_changed"))


def late_order_report(order_headers: DataFrame) -> DataFrame:
    """Per load batch: raw rows, dated rows, rows landing more than seven days
    after their order date, and the largest lag in days."""
    lag_days = F.datediff(F.to_date("ingested_at"), F.col("o_orderdate"))
    return order_headers.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count("o_orderdate").cast("bigint").alias("dated_rows"),
        F.count(F.when(is_late(), 1)).cast("bigint").alias("late_rows"),
        F.max(lag_days).cast("bigint").alias("max_lag_days"),
    ).orderBy("batch_no")


def orphan_order_rows(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current orders whose customer key is set but names no account."""
    keys = accounts.select(F.col("c_custkey").alias("o_custkey"))
    return orders.filter(F.col("o_custkey").isNotNull()).join(keys, "o_custkey", "left_anti")


def orphan_orders(orphans: DataFrame, changes: DataFrame) -> DataFrame:
    """Orphan orders grouped by the missing key, and whether the change feed
    inserts or updates that account."""
    supplied = (changes.filter(F.col("op").isin("I", "U"))
                .select(F.col("c_custkey").alias("_sk")).distinct())
    g = orphans.groupBy("o_custkey").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("o_totalprice").cast(MONEY).alias("revenue"),
        F.min("o_orderdate").alias("first_order_date"),
        F.max("o_orderdate").alias("last_order_date"))
    j = g.join(supplied, g["o_custkey"] == supplied["_sk"], "left")
    return j.select("o_custkey", "orders", "revenue", "first_order_date", "last_order_date",
                    F.col("_sk").isNotNull().alias("resolved"))


def _stack(table: str, counts: DataFrame, checks) -> DataFrame:
    """One row per check from a one-row frame of counts."""
    rows = F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).cast("bigint").alias("failing_rows"))
                     for c in checks])
    return counts.select(F.lit(table).alias("table_name"), F.explode(rows).alias("r"),
                         F.col("_total").cast("bigint").alias("total_rows")) \
        .select("table_name", "r.check_name", "r.failing_rows", "total_rows")


def data_quality_report(accounts: DataFrame, order_headers: DataFrame, changes: DataFrame,
                        segment_ref: DataFrame) -> DataFrame:
    """Counts of failed checks per input table; every check always has a row."""
    # accounts
    dup = (accounts.filter(F.col("c_custkey").isNotNull()).groupBy("c_custkey").count()
           .filter(F.col("count") > 1).select(F.col("c_custkey").alias("_dup")))
    codes = active_segment_codes(segment_ref)
    seg = normalize_segment("c_mktsegment")
    acc = (accounts.join(dup, accounts["c_custkey"] == dup["_dup"], "left")
           .withColumn("_seg", seg).join(codes, F.col("_seg") == F.col("_code"), "left"))
    acc_counts = acc.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(F.col("c_custkey").isNull(), 1)).alias("null_key"),
        F.count(F.when(F.col("_dup").isNotNull(), 1)).alias("duplicate_key"),
        F.count(F.when(F.col("c_mktsegment").isNull(), 1)).alias("null_segment"),
        F.count(F.when(F.col("_seg").isNotNull() & F.col("_code").isNull(), 1)).alias("unknown_segment"),
        F.count(F.when(clean_name("c_name").isNull(), 1)).alias("null_name"))
    acc_rows = _stack("accounts", acc_counts,
                      ["null_key", "duplicate_key", "null_segment", "unknown_segment", "null_name"])

    # order_headers, in one pass.  Rows equal in (o_orderkey, ingested_at)
    # are copies, so every check is evaluated once per version and weighted
    # by the version's row count ``n``.
    versions = order_headers.groupBy("o_orderkey", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("o_custkey").alias("o_custkey"), F.first("o_orderdate").alias("o_orderdate"),
        F.first("o_totalprice").alias("o_totalprice"))
    keys = accounts.select(F.col("c_custkey").alias("_k")).filter(F.col("_k").isNotNull()).distinct()

    def weighted(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0))
    per_key = versions.groupBy("o_orderkey").agg(
        F.count(F.lit(1)).alias("v"), F.sum("n").alias("n"),
        weighted(F.col("o_custkey").isNull()).alias("null_customer"),
        weighted(F.col("o_orderdate").isNull()).alias("null_date"),
        weighted(F.col("o_totalprice").isNull()).alias("null_price"),
        weighted(is_late()).alias("late"))
    # A customer's rows are counted before they meet the accounts, so one with very many orders is a single row there.
    by_customer = order_headers.filter(F.col("o_custkey").isNotNull()).groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    unknown = (by_customer.join(keys, F.col("o_custkey") == F.col("_k"), "left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unknown_customer")))
    checks = ["null_customer", "null_date", "null_price", "late"]
    order_one = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_total"),
        F.coalesce(F.sum(F.col("n") - F.col("v")), F.lit(0)).alias("exact_repeat"),
        F.coalesce(F.sum(F.col("v") - 1), F.lit(0)).alias("superseded"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in checks]).withColumn("unknown_customer", unknown.scalar())
    oh_rows = _stack("order_headers", order_one, ["exact_repeat", "superseded", "null_customer", "unknown_customer", *checks[1:]])

    # account_changes
    first_insert = (changes.filter(F.col("op") == "I").groupBy("c_custkey")
                    .agg(F.min(F.struct("changed_at", "change_id")).alias("_first_i"))
                    .withColumnRenamed("c_custkey", "_ik"))
    snap_keys = keys.withColumnRenamed("_k", "_sk")
    ch = (changes.join(first_insert, changes["c_custkey"] == first_insert["_ik"], "left")
          .join(snap_keys, changes["c_custkey"] == snap_keys["_sk"], "left"))
    before_insert = F.col("_first_i").isNull() | (F.struct("changed_at", "change_id") < F.col("_first_i"))
    orphan = F.col("op").isin("U", "D") & F.col("_sk").isNull() & before_insert
    ch_counts = ch.agg(
        F.count(F.lit(1)).alias("_total"),
        (F.count(F.lit(1)) - F.count_distinct("change_id")).alias("exact_repeat"),
        F.count(F.when(orphan, 1)).alias("orphan_update"))
    ch_rows = _stack("account_changes", ch_counts, ["exact_repeat", "orphan_update"])
    return acc_rows.unionByName(oh_rows).unionByName(ch_rows)
