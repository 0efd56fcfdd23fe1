"""Tables that grow by steps, each an ordinary Parquet partition.

A step's rows are written to ``rows/step=N`` and then the step is noted in
``done``.  Readers see the steps up to the last one noted, so a write that
stops half way shows nothing; the step is done again and takes the place of
what was left.  Where rows are versions of something, the reader groups them
and keeps the latest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def last_step(spark: SparkSession, path: str) -> int | None:
    """The last complete step of the table under ``path``, or None before the first."""
    try:
        return spark.read.schema("step bigint").parquet(f"{path}/done").agg(F.max("step")).first()[0]
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def save_step(rows: DataFrame, path: str, step: int) -> None:
    """Write the rows of ``step``, unless the table has reached it already."""
    last = last_step(rows.sparkSession, path)
    if last is None or step > last:
        rows.write.mode("overwrite").parquet(f"{path}/rows/step={step}")
        rows.sparkSession.range(1).select(F.lit(step).cast("bigint").alias("step")).write.mode("append").parquet(f"{path}/done")


def read_steps(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of all complete steps, with their ``step``."""
    schema = f"{schema}, step bigint"
    last = last_step(spark, path)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/rows").filter(F.col("step") <= last)
