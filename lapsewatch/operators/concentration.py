"""Revenue concentration: the share of revenue at risk held by the top tenth
of churned customers in each segment.

Summing the ``k`` largest values of a group exactly needs their ranks, but a
segment can hold a large share of all customers, so ranking whole segments
in one task each does not scale.  Instead:

1. one aggregation per segment gives ``n``, the total and two approximate
   quantiles bracketing the ``k``-th largest value;
2. one pass counts and sums the values above the bracket and counts those
   inside it; the bracket is exact when ``above <= k <= above + inside``;
3. only the values inside the bracket (a small slice of the segment) are
   ranked, and the ``k - above`` largest of them are added.

When a bracket does not hold (tiny segments, or the quantile sketch missing
its error bound) that segment is ranked in full, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import percent
from lapsewatch.operators.profile import churned
from lapsewatch.params import ChurnParams
from lapsewatch.sources.locations import ensure_checkpoint_dir

MONEY = "decimal(38,2)"
ACCURACY = 100_000
BAND = 0.002


def _join(left: DataFrame, right: DataFrame, group: str, how: str = "inner") -> DataFrame:
    """Join on the group column with a null group matching itself."""
    r = right.withColumnRenamed(group, "_g")
    return left.join(r, F.col(group).eqNullSafe(F.col("_g")), how).drop("_g")


def top_fraction_sum(rows: DataFrame, group: str, value: str, fraction: float = 0.1) -> DataFrame:
    """Per group: ``n``, ``k = ceil(n * fraction)``, the sum of the ``k``
    largest values (``top``) and the sum of all values (``total``)."""
    q_lo, q_hi = max(0.0, 1 - fraction - BAND), min(1.0, 1 - fraction + BAND)
    v = F.col(value)
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(v).cast(MONEY).alias("total"),
        F.percentile_approx(v.cast("double"), [q_lo, q_hi], ACCURACY).alias("_q"))
    stats = stats.withColumn("k", F.ceil(F.col("n") * F.lit(fraction)).cast("bigint"))
    tagged = _join(rows, stats.select(group, "_q"), group)
    above = v.cast("double") > F.col("_q")[1]
    inside = (v.cast("double") >= F.col("_q")[0]) & ~above
    counts = tagged.groupBy(group).agg(
        F.count(F.when(above, 1)).alias("_c_hi"),
        F.sum(F.when(above, v)).cast(MONEY).alias("_s_hi"),
        F.count(F.when(inside, 1)).alias("_c_in"))
    stats = _join(stats, counts, group, "left").withColumn(
        "_ok", (F.col("_c_hi") <= F.col("k")) & (F.col("k") <= F.col("_c_hi") + F.col("_c_in")))
    # Values to rank: the bracket when it holds, the whole group otherwise.
    cand = (_join(rows, stats.select(group, "_q", "_ok"), group)
            .filter(~F.col("_ok") | ((v.cast("double") >= F.col("_q")[0]) & (v.cast("double") <= F.col("_q")[1])))
            .drop("_q", "_ok"))
    w = Window.partitionBy(group).orderBy(F.desc(value))
    ranked = _join(cand.withColumn("_r", F.row_number().over(w)),
                   stats.select(group, "k", "_c_hi", "_ok"), group)
    need = F.when(F.col("_ok"), F.col("k") - F.col("_c_hi")).otherwise(F.col("k"))
    band_sum = ranked.filter(F.col("_r") <= need).groupBy(group).agg(F.sum(v).cast(MONEY).alias("_s_band"))
    out = _join(stats, band_sum, group, "left")
    zero = F.lit(0).cast(MONEY)
    top = (F.when(F.col("_ok"), F.coalesce(F.col("_s_hi"), zero)).otherwise(zero)
           + F.coalesce(F.col("_s_band"), zero)).cast(MONEY)
    return out.select(group, "n", "k", top.alias("top"), "total")


def revenue_concentration(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Per segment: churned customers, the top tenth's count and revenue,
    all revenue at risk and the top tenth's share (null revenue as 0)."""
    ensure_checkpoint_dir(profile.sparkSession)
    # The churned rows feed several passes below; saving them once (one row
    # per churned customer) keeps the orders from being read again per pass.
    rows = churned(profile, params).select(
        "c_mktsegment", F.coalesce(F.col("total_revenue"), F.lit(0).cast(MONEY)).alias("rev")).checkpoint()
    t = top_fraction_sum(rows, "c_mktsegment", "rev", 0.1)
    return t.select(
        "c_mktsegment", F.col("n").cast("bigint").alias("churned_customers"),
        F.col("k").cast("bigint").alias("top_customers"), F.col("top").alias("top_revenue"),
        F.col("total").alias("segment_revenue"),
        percent("top", "total").alias("top_share_pct"),
    ).orderBy(F.asc_nulls_first("c_mktsegment"))
