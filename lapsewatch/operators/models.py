"""Model-based views: a churn classifier and behaviour clusters.

Features are built with Spark aggregations over the order history; the
models are Spark ML estimators (or, for clustering, Lloyd iterations
written as Spark aggregations), so training data is never gathered on one
machine.  Only model parameters (a few coefficients or centroids) reach the
driver.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import normalize_segment
from lapsewatch.operators.activity import order_gap_stats
from lapsewatch.operators.profile import customer_profile
from lapsewatch.params import as_date
from lapsewatch.sources.locations import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FEATURES = ("recency", "log_orders", "log_revenue", "tenure", "orders_90", "orders_180", "orders_365",
            "mean_gap", "log_last_year_revenue")
# The days back from a forecast that count as recent.
RECENT_DAYS = 730


def churn_features(accounts: DataFrame, orders: DataFrame, cutoff) -> DataFrame:
    """One row per known account with an order dated before ``cutoff``:
    features from those orders only."""
    cutoff = as_date(cutoff)
    before = orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") < F.lit(cutoff)))
    age = F.datediff(F.lit(cutoff), F.col("o_orderdate"))
    price = F.coalesce(F.col("o_totalprice"), F.lit(0)).cast("double")
    g = before.groupBy("o_custkey").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(price).alias("rev"),
        F.min(age).alias("recency"),
        F.max(age).alias("tenure"),
        F.count(F.when(age <= 90, 1)).alias("orders_90"),
        F.count(F.when(age <= 180, 1)).alias("orders_180"),
        F.count(F.when(age <= 365, 1)).alias("orders_365"),
        F.sum(F.when(age <= 365, price).otherwise(0.0)).alias("rev_365"))
    known = accounts.select(F.col("c_custkey").alias("o_custkey"))
    return g.join(known, "o_custkey").select(
        F.col("o_custkey").alias("c_custkey"),
        F.col("recency").cast("double"), F.log1p("n").alias("log_orders"), F.log1p(F.greatest("rev", F.lit(0.0)))
        .alias("log_revenue"), F.col("tenure").cast("double"),
        F.col("orders_90").cast("double"), F.col("orders_180").cast("double"), F.col("orders_365").cast("double"),
        ((F.col("tenure") - F.col("recency")) / F.col("n")).cast("double").alias("mean_gap"),
        F.log1p(F.greatest("rev_365", F.lit(0.0))).alias("log_last_year_revenue"))


def churn_labels(orders: DataFrame, cutoff, horizon_days: int = 300) -> DataFrame:
    """Customers with an order dated from ``cutoff`` through the last day of the horizon."""
    cutoff = as_date(cutoff)
    end = cutoff + dt.timedelta(days=horizon_days - 1)
    return (orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").between(cutoff, end))
            .select(F.col("o_custkey").alias("c_custkey")).distinct().withColumn("_active", F.lit(True)))


def labelled_features(accounts: DataFrame, orders: DataFrame, cutoff, horizon_days: int) -> DataFrame:
    """Features at the cutoff with ``label`` 1 for no order from then through the horizon."""
    return (churn_features(accounts, orders, cutoff)
            .join(churn_labels(orders, cutoff, horizon_days), "c_custkey", "left")
            .withColumn("label", F.when(F.col("_active"), 0).otherwise(1).cast("int")).drop("_active"))


def fit_churn_model(train: DataFrame) -> PipelineModel:
    """Logistic regression on standardised features."""
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, regParam=0.001)]).fit(train)
    fitted = model.stages[-1]
    if fitted.summary.totalIterations >= fitted.getMaxIter():
        raise RuntimeError(f"the churn model has not converged after {fitted.getMaxIter()} iterations")
    return model


def churn_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).withColumn("churn_probability", vector_to_array("probability")[1].cast("double"))


def churn_classifier(accounts: DataFrame, orders: DataFrame, cutoff="1998-01-01", horizon_days: int = 300,
                     holdout_mod: int = 5) -> DataFrame:
    """Probability that each buying account places no order in the horizon.

    Accounts whose key is divisible by ``holdout_mod`` are held out: the
    model learns from the others.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    labelled = (labelled_features(accounts, orders, cutoff, horizon_days)
                .withColumn("holdout", F.pmod(F.col("c_custkey"), F.lit(holdout_mod)) == 0)
                .checkpoint())  # one row per account; the fit, the scores and the check read it
    model = fit_churn_model(labelled.filter(~F.col("holdout")))
    return churn_probability(model, labelled).select("c_custkey", "label", "holdout", "churn_probability")


def retention_offer_targets(accounts: DataFrame, orders: DataFrame, as_of, churn_days: int = 300,
                            silence_ratio: float = 3.0, horizon_days: int = 300) -> DataFrame:
    """Accounts to make an offer to, those with the most revenue to recover first.

    Targets are churned, or silent for more than ``silence_ratio`` times their own
    mean gap between order days.  The chance of no further order comes from a
    model that learns how the last ``horizon_days`` up to the report date turned
    out; nothing later is looked at.
    """
    as_of = as_date(as_of)
    ensure_checkpoint_dir(orders.sparkSession)
    seen = orders.filter(F.col("o_orderdate") <= F.lit(as_of))
    cutoff = as_of - dt.timedelta(days=horizon_days - 1)
    history = labelled_features(accounts, seen, cutoff, horizon_days).checkpoint()
    if history.isEmpty():
        raise ValueError(f"no account ordered before {cutoff}, so there is nothing to learn from")
    model = fit_churn_model(history)
    scored = churn_probability(model, churn_features(accounts, seen, as_of + dt.timedelta(days=1)))
    gaps = order_gap_stats(seen).select(F.col("o_custkey").alias("c_custkey"), "mean_gap_days")
    silence = F.col("days_since_last_order")
    reason = (F.when(silence > churn_days, "churned")
              .when(silence > silence_ratio * F.col("mean_gap_days"), "early_warning"))
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(38,2)")
    targets = (customer_profile(accounts, seen, as_of).join(gaps, "c_custkey", "left").withColumn("reason", reason)
               .filter("reason is not null").join(scored.select("c_custkey", "churn_probability"), "c_custkey")
               .select("c_custkey", "reason", revenue.alias("lifetime_revenue"), "churn_probability",
                       (F.col("churn_probability") * revenue.cast("double")).alias("expected_revenue")))
    return numbered(targets, "target_rank", F.desc("expected_revenue"), F.asc("c_custkey")).select(
        "target_rank", *targets.columns)


def numbered(rows: DataFrame, name: str, *order) -> DataFrame:
    """Number all rows from 1 in the given order, which must be total.

    Rows are sorted into ranges, numbered within each, and moved on by the
    number of rows in the ranges before, so no task sees all of them.
    """
    # Saved, as the bounds of the ranges are sampled and may differ from run to run.
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.groupBy("_range").count().select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(starts, "_range").withColumn(name, F.col("_before") + place).drop("_range", "_before")


def recent_revenue(orders: DataFrame, until) -> DataFrame:
    """Per customer with an order up to ``until``: its recent revenue, and the
    group of customers of like silence and activity that it belongs to."""
    age = F.datediff(F.lit(until), F.col("o_orderdate"))
    price = F.coalesce(F.col("o_totalprice"), F.lit(0)).cast("double")
    silence = F.least(F.floor(F.min(age) / 30), F.lit(24))
    activity = F.least(F.floor(F.log2(F.count(F.when(age < RECENT_DAYS, 1)) + 1)), F.lit(4))
    return (orders.filter(F.col("o_custkey").isNotNull() & (age >= 0)).groupBy(F.col("o_custkey").alias("c_custkey"))
            .agg(F.greatest(F.sum(F.when(age < RECENT_DAYS, price)), F.lit(0.0)).alias("recent"),
                 F.struct(silence.alias("silence"), activity.alias("activity")).alias("like")))


def customer_revenue_forecast(accounts: DataFrame, orders: DataFrame, as_of, horizon_days: int = 90) -> DataFrame:
    """What each buying account is expected to spend in the ``horizon_days`` after ``as_of``.

    An account's recent revenue is multiplied by what customers of like silence
    and activity went on to spend, per unit of theirs, in the last
    ``horizon_days`` up to ``as_of``.  Without recent revenue the forecast is 0.
    """
    as_of = as_date(as_of)
    then = as_of - dt.timedelta(days=horizon_days)
    seen = orders.filter(F.col("o_orderdate") <= F.lit(as_of))
    spent = (seen.filter(F.col("o_orderdate") > F.lit(then)).groupBy(F.col("o_custkey").alias("c_custkey"))
             .agg(F.sum("o_totalprice").cast("double").alias("spent")))
    known = accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"))
    ratios = (recent_revenue(seen, then).join(known, "c_custkey", "left_semi").join(spent, "c_custkey", "left")
              .groupBy("like").agg(F.try_divide(F.sum("spent"), F.sum("recent")).alias("ratio")))
    # At most 25 groups of silence by 5 of activity.
    expected = F.coalesce(F.greatest(F.col("recent") * F.col("ratio"), F.lit(0.0)), F.lit(0.0))
    return (recent_revenue(seen, as_of).join(known, "c_custkey").join(F.broadcast(ratios), "like", "left")
            .select("c_custkey", "c_mktsegment", expected.alias("expected_revenue")))


def holdout_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``churn_probability`` on the holdout rows."""
    rows = scored.filter("holdout").select(F.col("label").cast("double").alias("label"),
                                           F.col("churn_probability").alias("p"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label",
                                        metricName="areaUnderROC").evaluate(rows)
    log.info("churn classifier holdout AUC %.4f", auc)
    return auc


def cluster_features(profile: DataFrame) -> DataFrame:
    """Standardised recency, ln(1 + orders) and ln(1 + revenue) of buyers
    (population standard deviation; a missing silence counts as the mean)."""
    buyers = profile.filter(F.col("total_orders") >= 1).select(
        "c_custkey",
        F.col("days_since_last_order").cast("double").alias("x"),
        F.log1p("total_orders").alias("y"),
        F.log1p(F.coalesce(F.col("total_revenue"), F.lit(0)).cast("double")).alias("z"))
    stats = buyers.agg(*[F.avg(c).alias(f"m{c}") for c in "xyz"],
                       *[F.stddev_pop(c).alias(f"s{c}") for c in "xyz"]).first()

    def std(c):
        s = stats[f"s{c}"] or 1.0
        return F.coalesce((F.col(c) - F.lit(stats[f"m{c}"])) / F.lit(s), F.lit(0.0)).alias(c)
    return buyers.select("c_custkey", std("x"), std("y"), std("z"))


def _assign(points: DataFrame, centroids) -> DataFrame:
    """Nearest centroid per point (ties to the lower id)."""
    dists = [F.struct(((F.col("x") - cx) ** 2 + (F.col("y") - cy) ** 2 + (F.col("z") - cz) ** 2).alias("d"),
                      F.lit(i).alias("i"))
             for i, (cx, cy, cz) in enumerate(centroids)]
    return points.withColumn("cluster", F.least(*dists)["i"])


def customer_clusters(profile: DataFrame, k: int = 4, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Four behaviour clusters by Lloyd's algorithm run to a fixed point:
    every customer is in its nearest cluster and every centroid is the mean
    of its members."""
    from pyspark.ml.clustering import KMeans
    points = cluster_features(profile).persist()
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="v").transform(points)
    init = KMeans(k=k, seed=seed, featuresCol="v", maxIter=5).fit(vec).clusterCenters()
    centroids = [tuple(float(v) for v in c) for c in init]
    before = None
    for _ in range(max_iter):
        assigned = _assign(points, centroids)
        members = tuple(assigned.agg(F.count(F.lit(1)), F.sum(F.xxhash64("c_custkey", "cluster").cast("decimal(38,0)"))).first())
        if members == before:
            break  # no account changed its cluster, so the centroids are the means of their members
        before = members
        means = {r["cluster"]: (r["x"], r["y"], r["z"]) for r in
                 assigned.groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y"),
                                                 F.avg("z").alias("z")).collect()}
        new = []
        for i in range(k):
            if i in means:
                new.append(means[i])
            else:
                # Re-seed an empty cluster with the point farthest from its centroid.
                far = (_assign(points, centroids)
                       .withColumn("_d", F.least(*[(F.col("x") - a) ** 2 + (F.col("y") - b) ** 2
                                                   + (F.col("z") - c) ** 2 for a, b, c in centroids]))
                       .orderBy(F.desc("_d"), "c_custkey").first())
                new.append((far["x"], far["y"], far["z"]))
        centroids = new
    else:
        raise RuntimeError(f"accounts still change clusters after {max_iter} rounds")
    final = _assign(points, centroids)
    cents = final.sparkSession.createDataFrame(
        [(i, *c) for i, c in enumerate(centroids)], "cluster int, cx double, cy double, cz double")
    return final.join(F.broadcast(cents), "cluster").select(
        "c_custkey", F.col("cluster").cast("int"), "cx", "cy", "cz")
