"""Segment summaries that look at account history or at late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_segment
from lapsewatch.operators.profile import churned
from lapsewatch.operators.segments import churn_summary, order_summary
from lapsewatch.params import ChurnParams

MONEY = "decimal(38,2)"


def churn_by_segment_at_last_order(profile: DataFrame, history: DataFrame, params: ChurnParams) -> DataFrame:
    """The segment churn summary using, for each churned customer, the
    segment of its history version in force at midnight after its last
    order (the snapshot segment when no version covers that instant).

    Each churned customer is joined with its own versions only and exactly
    one version can cover an instant, so the join output never exceeds the
    version count of the churned customers.
    """
    ch = churned(profile, params).withColumn(
        "_t", F.date_add("last_order_date", 1).cast("timestamp_ntz"))
    versions = history.select(F.col("c_custkey").alias("_hk"), F.col("c_mktsegment").alias("_hseg"),
                              "valid_from", "valid_to")
    covers = ((F.col("_hk") == F.col("c_custkey"))
              & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("_t")))
              & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_t"))))
    j = ch.join(versions, covers, "left")
    seg = F.when(F.col("_hk").isNotNull(), normalize_segment("_hseg")).otherwise(F.col("c_mktsegment"))
    rows = j.withColumn("c_mktsegment", seg).drop("_hk", "_hseg", "valid_from", "valid_to", "_t")
    return order_summary(churn_summary(rows, "c_mktsegment"))


def restatement(known: DataFrame, final: DataFrame) -> DataFrame:
    """Side by side churn summaries from early and from complete data."""
    k = known.select(F.col("c_mktsegment").alias("_sk"), F.col("churned_customers").alias("churned_known"),
                     F.col("revenue_at_risk").alias("revenue_known"))
    f = final.select(F.col("c_mktsegment").alias("_sf"), F.col("churned_customers").alias("churned_final"),
                     F.col("revenue_at_risk").alias("revenue_final"))
    j = k.join(f, k["_sk"].eqNullSafe(f["_sf"]), "full")
    zero = F.lit(0).cast(MONEY)
    return j.select(F.coalesce("_sk", "_sf").alias("c_mktsegment"), "churned_known", "churned_final",
                    "revenue_known", "revenue_final",
                    (F.coalesce("revenue_final", zero) - F.coalesce("revenue_known", zero)).cast(MONEY)
                    .alias("revenue_change"))


def versions_at_order_days(days: DataFrame, history: DataFrame) -> DataFrame:
    """For each (c_custkey, o_orderdate) row of ``days``: number, normalised
    segment and nation of the account's version in force at midnight after
    that day, all null when no version covers that instant.

    This is an as-of lookup done without pairing days with versions: day
    rows and version starts are merged in time order per account and the
    latest version is carried forward.  The carry runs within (account, hour)
    buckets; a table with the last version of each bucket (one row per
    account and hour with days or changes) carries it across buckets, so an account
    with very many versions is still spread over many tasks.
    """
    far_past = F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")
    q = days.select("c_custkey", "o_orderdate",
                    F.date_add("o_orderdate", 1).cast("timestamp_ntz").alias("_t"),
                    F.lit(1).alias("_kind"), F.lit(None).cast("int").alias("_ver"),
                    F.lit(None).cast("struct<ver:int,seg:string,nation:int,valid_to:timestamp_ntz>").alias("_v"))
    v = history.select(
        "c_custkey", F.lit(None).cast("date").alias("o_orderdate"),
        F.coalesce(F.col("valid_from"), far_past).alias("_t"), F.lit(0).alias("_kind"),
        F.col("version").alias("_ver"),
        F.struct(F.col("version").alias("ver"), normalize_segment("c_mktsegment").alias("seg"),
                 F.col("c_nationkey").alias("nation"), F.col("valid_to").alias("valid_to")).alias("_v"))
    rows = q.unionByName(v).withColumn("_bucket", F.date_trunc("hour", F.col("_t").cast("timestamp"))
                                       .cast("timestamp_ntz"))
    order = ["_t", "_kind", "_ver"]
    w_in = Window.partitionBy("c_custkey", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in", F.last("_v", ignorenulls=True).over(w_in))
    # One row per account and hour holding day rows or versions: the last
    # version of that hour, and the last version of any earlier hour.
    buckets = rows.groupBy("c_custkey", "_bucket").agg(
        F.max_by(F.col("_v"), F.when(F.col("_kind") == 0, F.struct("_t", "_ver"))).alias("_last"))
    w_b = Window.partitionBy("c_custkey").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("c_custkey", "_bucket", F.last("_last", ignorenulls=True).over(w_b).alias("_before"))
    found = rows.filter(F.col("_kind") == 1).join(carried, ["c_custkey", "_bucket"])
    ver = F.coalesce(F.col("_in"), F.col("_before"))
    ver = F.when(ver["valid_to"].isNull() | (ver["valid_to"] > F.col("_t")), ver)
    return found.select("c_custkey", "o_orderdate", ver["ver"].alias("account_version"),
                        ver["seg"].alias("c_mktsegment"), ver["nation"].alias("c_nationkey"))


def segment_at_order_days(days: DataFrame, history: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each (c_custkey, o_orderdate) row of ``days``: the account's segment
    by ``versions_at_order_days``, else the one it has in the snapshot."""
    snap = accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("_snap_seg"))
    return versions_at_order_days(days, history).join(snap, "c_custkey", "left").select(
        "c_custkey", "o_orderdate",
        F.when(F.col("account_version").isNotNull(), F.col("c_mktsegment")).otherwise(F.col("_snap_seg"))
        .alias("c_mktsegment"))


def order_facts(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every current order with the version, segment and nation its account had
    at midnight after the order day.

    Versions are looked up once per account and order day, so an account with
    very many orders costs the lookup no more than the calendar has days.
    """
    days = orders.select(F.col("o_custkey").alias("c_custkey"), "o_orderdate").dropna().distinct()
    then = versions_at_order_days(days, history).withColumnRenamed("c_custkey", "o_custkey")
    return orders.join(then, ["o_custkey", "o_orderdate"], "left").select(
        "o_orderkey", "o_custkey", "o_orderdate", "o_orderstatus", "o_totalprice",
        "account_version", "c_mktsegment", "c_nationkey")


def segment_migration_matrix(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per calendar quarter, the accounts whose segment at its end differs from
    that at its start, by both segments.

    An account's last change in a quarter sets its state at the quarter's end,
    and the one in its previous quarter with changes (else the snapshot) that
    at the start.  Each account thus brings one row per quarter with changes.
    """
    state = F.struct((F.col("op") != "D").alias("live"), normalize_segment("c_mktsegment").alias("segment"))
    last = (changes.groupBy("c_custkey", F.trunc("changed_at", "quarter").alias("quarter"))
            .agg(F.max_by(state, F.struct("changed_at", "change_id")).alias("after")))
    first = accounts.select("c_custkey", F.lit(None).cast("date").alias("quarter"),
                            F.struct(F.lit(True).alias("live"), normalize_segment("c_mktsegment").alias("segment"))
                            .alias("after"))
    w = Window.partitionBy("c_custkey").orderBy(F.asc_nulls_first("quarter"))
    moves = (first.unionByName(last).withColumn("before", F.lag("after").over(w))
             .filter(F.col("quarter").isNotNull() & F.col("before.live") & F.col("after.live")
                     & ~F.col("before.segment").eqNullSafe(F.col("after.segment"))))
    return (moves.groupBy("quarter", F.col("before.segment").alias("from_segment"),
                          F.col("after.segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("accounts")))
