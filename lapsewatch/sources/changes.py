"""The account change feed: upserts, version history and audit.

Changes are keyed by ``change_id`` (re-sent changes are exact copies) and
apply per account in order of ``changed_at``, then ``change_id``; arrival
order does not matter.  Because an insert or update sets all values and a
delete removes the row, an account's final state is decided by its last
change alone, which a partially aggregated ``max_by`` finds without ever
gathering an account's changes in one place.

The version history needs each change's successor within its account.
Some accounts receive a large share of all changes, so the successor is
found per (account, hour) bucket and the bucket boundaries are stitched with
a per-account table holding one row per hour with changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUE_COLUMNS = ("c_name", "c_mktsegment", "c_nationkey", "c_acctbal")
UPSERT_COLUMNS = ("c_custkey",) + VALUE_COLUMNS + ("last_change_id", "last_changed_at")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each ``change_id`` once."""
    return changes.dropDuplicates(["change_id"])


def last_changes(changes: DataFrame) -> DataFrame:
    """Per account, its last change by (changed_at, change_id)."""
    order = F.struct("changed_at", "change_id")
    value = F.struct("op", *VALUE_COLUMNS, "change_id", "changed_at")
    return (changes.groupBy("c_custkey").agg(F.max_by(value, order).alias("last"))
            .select("c_custkey", *[F.col(f"last.{c}").alias(c) for c in ("op",) + VALUE_COLUMNS],
                    F.col("last.change_id").alias("last_change_id"),
                    F.col("last.changed_at").alias("last_changed_at")))


def upsert_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """The account table after applying all changes on top of the snapshot.

    Text is kept as stored.  Accounts without changes keep their snapshot
    values and null ``last_change_id`` / ``last_changed_at``.
    """
    snap = accounts.select("c_custkey", *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS])
    last = last_changes(changes)
    j = snap.join(last, "c_custkey", "full")
    has_change = F.col("op").isNotNull()
    cols = [F.col("c_custkey")]
    for c in VALUE_COLUMNS:
        cols.append(F.when(has_change, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
    cols += [F.col("last_change_id"), F.col("last_changed_at")]
    return j.filter(~has_change | (F.col("op") != "D")).select(*cols)


def sequence_within_key(df: DataFrame, key: str, time_col: str, id_col: str, counted: str) -> DataFrame:
    """Add ``_next_time`` (the next row's ``time_col`` within ``key``) and
    ``_seq`` (running count of rows with ``counted`` = 1 within ``key``, up to
    and including this row), ordering rows by (time, id) with null time first.

    Rows are ranked within (key, hour of time) buckets; a table with one row
    per bucket carries counts and first rows across bucket boundaries.
    """
    bucket = F.coalesce(F.date_trunc("hour", F.col(time_col)),
                        F.lit("0001-01-01 00:00:00").cast("timestamp")).cast("timestamp_ntz")
    df = df.withColumn("_bucket", bucket)
    order = [F.asc_nulls_first(time_col), F.asc(id_col)]
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order)
    inner = df.select(
        "*",
        F.lead(time_col).over(w_in).alias("_next_in"),
        F.sum(counted).over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_rn_in"))
    buckets = df.groupBy(key, "_bucket").agg(
        F.sum(counted).alias("_cnt"),
        F.min_by(F.col(time_col), F.struct(F.col(time_col), F.col(id_col))).alias("_first_time"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    buckets = buckets.select(
        key, "_bucket",
        F.coalesce(F.sum("_cnt").over(w_b.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("_first_time").over(w_b).alias("_next_bucket_time"))
    j = inner.join(buckets, [key, "_bucket"])
    return (j.withColumn("_next_time", F.coalesce(F.col("_next_in"), F.col("_next_bucket_time")))
             .withColumn("_seq", (F.col("_before") + F.col("_rn_in")).cast("int"))
             .drop("_next_in", "_next_bucket_time", "_before", "_rn_in", "_bucket"))


def account_history_scd2(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every account with its validity interval.

    Snapshot accounts get a first version with null ``valid_from``.  Each
    insert or update opens a version at its ``changed_at``; every change
    closes the version open before it; a delete opens nothing.
    """
    snap = accounts.select(
        "c_custkey", F.lit("S").alias("op"), *VALUE_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("bigint").alias("change_id"))
    ch = distinct_changes(changes).select("c_custkey", "op", *VALUE_COLUMNS, "changed_at", "change_id")
    events = snap.unionByName(ch).withColumn("_opens", (F.col("op") != "D").cast("int"))
    seq = sequence_within_key(events, "c_custkey", "changed_at", "change_id", "_opens")
    return seq.filter(F.col("_opens") == 1).select(
        "c_custkey", F.col("_seq").alias("version"), *VALUE_COLUMNS,
        F.col("changed_at").alias("valid_from"), F.col("_next_time").alias("valid_to"), "change_id")


def account_change_audit(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Per account in the feed: change counts by kind, first and last change
    time, whether the snapshot holds it and whether it is live at the end."""
    ch = distinct_changes(changes)
    per = ch.groupBy("c_custkey").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "I", 1)).alias("inserts"),
        F.count(F.when(F.col("op") == "U", 1)).alias("updates"),
        F.count(F.when(F.col("op") == "D", 1)).alias("deletes"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.max_by(F.col("op"), F.struct("changed_at", "change_id")).alias("_last_op"))
    snap = accounts.select(F.col("c_custkey").alias("_snap_key")).distinct()
    j = per.join(snap, per["c_custkey"] == snap["_snap_key"], "left")
    return j.select(
        "c_custkey", *[F.col(c).cast("bigint") for c in ("changes", "inserts", "updates", "deletes")],
        "first_changed_at", "last_changed_at",
        F.col("_snap_key").isNotNull().alias("in_snapshot"),
        F.when(F.col("_last_op") == "D", F.lit("deleted")).otherwise(F.lit("live")).alias("final_state"))
