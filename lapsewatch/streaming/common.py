"""Shared pieces of the streaming jobs.

Each job reads its feed with ``readStream`` and handles every micro-batch in
``foreachBatch``.  Spark's checkpoint records which input files are done;
the tables that the handlers write record the last micro-batch they hold, so a
micro-batch repeated after a stop is not added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.sources.schemas import SCHEMAS
from lapsewatch.sources.tables import table_path


def feed_path(base: str, table: str) -> str:
    """A pattern for all files of a table, which may be one file or a folder of them."""
    return f"{table_path(base, table)}*"


def read_feed(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path`` with the declared schema
    of ``table``, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler, checkpoint: str, stop_after_batches: int | None = None, output_mode: str = "append") -> bool:
    """Process everything available now through ``handler``; tell whether the end was reached.

    ``stop_after_batches`` stops the query after that many micro-batches, as
    an interruption would; a later run with the same checkpoint resumes.
    """
    seen = {"n": 0}

    def guarded(df, epoch_id):
        if stop_after_batches is not None and seen["n"] >= stop_after_batches:
            raise _Stop()
        handler(df, epoch_id)
        seen["n"] += 1

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(guarded)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as err:
        if stop_after_batches is None or "_Stop" not in str(err):
            raise
        return False
    return True


class _Stop(RuntimeError):
    """Raised inside a micro-batch to stop a query early."""
