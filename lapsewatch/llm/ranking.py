"""The first rows of each group, without a task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_of_each(rows: DataFrame, of: str, order: list[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows for each value of ``of`` by ``order``, numbered from 1 in ``rank``.

    ``order`` must leave no ties that matter.  Each group is dealt over all
    shuffle partitions, and the last sort sees the first ``k`` rows of each
    share, however large the group is.
    """
    shares = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(shares)))
    first = (dealt.withColumn("rank", F.row_number().over(Window.partitionBy(of, "_share").orderBy(*order)))
             .filter(F.col("rank") <= k).drop("rank", "_share"))
    return first.withColumn("rank", F.row_number().over(Window.partitionBy(of).orderBy(*order))).filter(F.col("rank") <= k)
