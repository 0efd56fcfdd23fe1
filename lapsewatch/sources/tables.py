"""Read input tables with their declared schemas.

Tables live as Parquet datasets named ``<table>.parquet`` under a base path
(any Hadoop-compatible URI).  ``read_table`` checks that the required columns
exist, then casts every declared column to its declared type; columns that
are declared but absent and not required come back as typed nulls, so later
steps see one stable schema.  Only the columns a query selects are read from
storage: the casts are projections that Catalyst prunes and pushes down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.sources.schemas import REQUIRED, SCHEMAS


class MissingColumnError(ValueError):
    """An input table lacks a column that the job requires."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str, required=None) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``.

    Raises ``MissingColumnError`` when a required column is absent.
    """
    schema = SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    needed = REQUIRED[name] if required is None else required
    missing = [c for c in needed if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {name} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str, required=None) -> DataFrame:
    """Read table ``name`` from ``base`` with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), name, required)


def save_by_validity(checked: DataFrame, path: str) -> DataFrame:
    """Save checked rows in one write, the valid ones under ``valid=true`` and the
    quarantined ones under ``valid=false``, and return both read back."""
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(*checked.columns)


class Tables:
    """The input tables of one data set, read lazily from a base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def order_headers(self) -> DataFrame:
        return self.read("order_headers")

    @property
    def account_changes(self) -> DataFrame:
        return self.read("account_changes")

    @property
    def segment_ref(self) -> DataFrame:
        return self.read("segment_ref")

    @property
    def report_schedule(self) -> DataFrame:
        return self.read("report_schedule")
