"""Declared schemas of the input tables.

Each table has a fixed set of columns with fixed types.  ``REQUIRED`` lists
the columns a job cannot run without; reading a table that lacks one fails
before any work is done.
"""

from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DecimalType(12, 2)),
    T.StructField("c_phone", T.StringType()),
    T.StructField("c_address", T.StringType()),
    T.StructField("c_comment", T.StringType()),
    T.StructField("c_created_at", T.TimestampNTZType()),
])

ORDER_HEADERS = T.StructType([
    T.StructField("o_orderkey", T.LongType()),
    T.StructField("o_custkey", T.LongType()),
    T.StructField("o_orderstatus", T.StringType()),
    T.StructField("o_totalprice", T.DecimalType(15, 2)),
    T.StructField("o_orderdate", T.DateType()),
    T.StructField("o_orderpriority", T.StringType()),
    T.StructField("o_clerk", T.StringType()),
    T.StructField("o_comment", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("batch_no", T.IntegerType()),
])

ACCOUNT_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("c_custkey", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_mktsegment", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DecimalType(12, 2)),
])

SEGMENT_REF = T.StructType([
    T.StructField("segment_code", T.StringType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

REPORT_SCHEDULE = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("scheduled_at", T.TimestampNTZType()),
    T.StructField("as_of", T.DateType()),
])

SCHEMAS = {
    "accounts": ACCOUNTS,
    "order_headers": ORDER_HEADERS,
    "account_changes": ACCOUNT_CHANGES,
    "segment_ref": SEGMENT_REF,
    "report_schedule": REPORT_SCHEDULE,
}

# Columns every job that reads the table needs.
REQUIRED = {
    "accounts": ("c_custkey", "c_name", "c_mktsegment"),
    "order_headers": ("o_orderkey", "o_custkey", "o_totalprice", "o_orderdate", "ingested_at"),
    "account_changes": ("change_id", "c_custkey", "op", "changed_at"),
    "segment_ref": ("segment_code", "active"),
    "report_schedule": ("run_id", "as_of"),
}
