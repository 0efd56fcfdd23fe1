"""Account master loading: standardise text, check rows, split valid from quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import clean_name, normalize_segment
from lapsewatch.sources.tables import save_by_validity

ACCOUNT_COLUMNS = ("c_custkey", "c_name", "c_mktsegment", "c_nationkey", "c_acctbal", "c_created_at")


def active_segment_codes(segment_ref: DataFrame) -> DataFrame:
    """The active segment codes.  The reference table is a short fixed list of
    codes, so it is broadcast to the join."""
    return F.broadcast(segment_ref.filter(F.col("active")).select(F.col("segment_code").alias("_code")).distinct())


def standardise_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with trimmed names (empty to null) and normalised segments."""
    return accounts.select(
        "c_custkey",
        clean_name("c_name").alias("c_name"),
        normalize_segment("c_mktsegment").alias("c_mktsegment"),
        "c_nationkey", "c_acctbal", "c_created_at",
    )


def classify_accounts(accounts: DataFrame, segment_ref: DataFrame) -> DataFrame:
    """Standardised accounts with ``valid`` and the first failing check.

    Checks, in order: ``null_key``, ``duplicate_key`` (the key occurs on more
    than one row), ``bad_segment`` (standardised segment null or not an active
    code).  Repeated keys are found with a partially aggregated count, so a
    key repeated on many rows is combined map-side before the shuffle.
    """
    std = standardise_accounts(accounts)
    dup = (accounts.filter(F.col("c_custkey").isNotNull())
           .groupBy("c_custkey").count()
           .filter(F.col("count") > 1)
           .select(F.col("c_custkey").alias("_dup_key")))
    codes = active_segment_codes(segment_ref)
    joined = (std.join(dup, std["c_custkey"] == dup["_dup_key"], "left")
                 .join(codes, F.col("c_mktsegment") == F.col("_code"), "left"))
    reason = (F.when(F.col("c_custkey").isNull(), F.lit("null_key"))
               .when(F.col("_dup_key").isNotNull(), F.lit("duplicate_key"))
               .when(F.col("_code").isNull(), F.lit("bad_segment")))
    return (joined.withColumn("reason", reason)
                  .withColumn("valid", F.col("reason").isNull())
                  .select(*ACCOUNT_COLUMNS, "valid", "reason"))


def load_accounts(accounts: DataFrame, segment_ref: DataFrame, path: str) -> DataFrame:
    """Save standardised accounts under ``path``, valid ones apart from the
    quarantined ones with their reason, and return both read back."""
    return save_by_validity(classify_accounts(accounts, segment_ref), path)
