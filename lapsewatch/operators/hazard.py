"""How segment, first order value and joining date change an account's risk of churning.

A proportional-hazards model: at any age, an account's risk is a common one
times the exponential of its weighted factors.  Each step of the fit sums the
accounts per duration in Spark.  The sums over all accounts still at risk at a
duration follow from those by running totals over at most one row per day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_segment
from lapsewatch.params import ChurnParams
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Segments with a factor of their own; the risk is relative to BASE, and all others are OTHER.
SEGMENTS, BASE = ("BUILDING", "FURNITURE", "HOUSEHOLD", "MACHINERY"), "AUTOMOBILE"
FACTORS = (*SEGMENTS, "OTHER", "first_value", "first_year")
START = dt.date(1992, 1, 1)
#: Steps of the fit at most, and the gain in log-likelihood that ends it.
STEPS, CLOSE = 50, 1e-9


def account_factors(orders: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """Per buying account: the factors, ``t_days`` from its first order to churn or the report date, and whether it churned."""
    as_of = F.lit(params.as_of)
    days = (orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") <= as_of)).groupBy("o_custkey", "o_orderdate")
            .agg(F.coalesce(F.sum("o_totalprice"), F.lit(0)).cast("double").alias("value")))
    bought = days.groupBy("o_custkey").agg(F.min("o_orderdate").alias("first"), F.max("o_orderdate").alias("last"),
                                           F.min_by("value", "o_orderdate").alias("value"))
    known = accounts.select("c_custkey", F.coalesce(normalize_segment("c_mktsegment"), F.lit("")).alias("segment"))
    churned = F.datediff(as_of, "last") > params.churn_days
    flags = [(F.col("segment") == s).cast("double").alias(s) for s in SEGMENTS]
    return bought.join(known, F.col("o_custkey") == F.col("c_custkey")).select(
        F.datediff(F.when(churned, F.col("last")).otherwise(as_of), "first").alias("t_days"), churned.alias("churned"), *flags,
        (~F.col("segment").isin(BASE, *SEGMENTS)).cast("double").alias("OTHER"),
        F.log1p(F.greatest("value", F.lit(0.0))).alias("first_value"), (F.datediff("first", F.lit(START)) / 365.25).alias("first_year"))


def churn_hazard_factors(orders: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """One row per factor with its ``hazard_ratio`` and the ``std_error`` of its coefficient.

    A factor that is the same for all accounts has nulls.
    """
    spark = orders.sparkSession
    ensure_checkpoint_dir(spark)
    rows = account_factors(orders, accounts, params).checkpoint()
    ranges = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in FACTORS for f in (F.min, F.max, F.avg)]).first()
    used = [c for c in FACTORS if ranges[f"min_{c}"] != ranges[f"max_{c}"]]
    found = {}
    if used:
        coefficients, errors = fit(rows, used, [ranges[f"avg_{c}"] for c in used])
        found = {c: (float(np.exp(b)), float(e)) for c, b, e in zip(used, coefficients, errors)}
    return spark.createDataFrame([(c, *found.get(c, (None, None))) for c in FACTORS], "factor string, hazard_ratio double, std_error double")


def fit(rows: DataFrame, factors: list[str], means: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients with the greatest partial likelihood, ties by Breslow, and their standard errors."""
    n = len(factors)
    x = [F.col(c) - m for c, m in zip(factors, means)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    now, step, before = np.zeros(n), np.zeros(n), -np.inf
    for _ in range(STEPS):
        weight = F.exp(sum((value * float(b) for value, b in zip(x, now)), F.lit(0.0)))
        sums = (rows.withColumn("_w", weight).groupBy("t_days")
                .agg(F.count_if("churned"), *[F.sum(F.when(F.col("churned"), value).otherwise(0.0)) for value in x], F.sum("_w"),
                     *[F.sum(F.col("_w") * value) for value in x], *[F.sum(F.col("_w") * x[i] * x[j]) for i, j in pairs])
                .orderBy(F.desc("t_days")).toPandas().to_numpy(float)[:, 1:])
        events, own, at_risk = sums[:, 0], sums[:, 1:n + 1].sum(0), np.cumsum(sums[:, n + 1:], 0)
        total, mean = at_risk[:, 0], at_risk[:, 1:n + 1] / at_risk[:, :1]
        likelihood = own @ now - events @ np.log(total)
        if likelihood < before - 1e-9 * abs(before):  # too far: go back half of the step
            step /= 2
            now = now - step
            continue
        information = np.zeros((n, n))
        for (i, j), square in zip(pairs, at_risk[:, n + 1:].T):
            information[i, j] = information[j, i] = events @ (square / total - mean[:, i] * mean[:, j])
        before, inverse = likelihood, np.linalg.pinv(information)
        slope = own - events @ mean
        step = inverse @ slope
        now = now + step
        if slope @ step / 2 < CLOSE:
            break
    return now, np.sqrt(np.maximum(np.diag(inverse), 0))
