"""Approximate, sampled and model-based queries against exact computations."""

import math

import numpy as np
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators import approx, models
from lapsewatch.sources.tables import Tables


def test_approx_distinct_within_five_percent(spark, sf001):
    est = {r["month"]: r["active_customers_est"] for r in jobs.approx_active_customers_by_month(spark, sf001).collect()}
    exact = {r["month"]: r["active_customers"] for r in jobs.monthly_active_customers(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n, (m, est[m], n)


def test_value_quantiles_within_one_percent(spark, sf001):
    prof = jobs.customer_profile(spark, sf001).filter(F.col("total_revenue").isNotNull()).toPandas()
    got = {r["c_mktsegment"]: r for r in jobs.customer_value_quantiles(spark, sf001).collect()}
    for seg, grp in prof.groupby(prof["c_mktsegment"].fillna("<null>")):
        vals = np.sort(grp["total_revenue"].astype(float).to_numpy())
        row = got[None if seg == "<null>" else seg]
        assert row["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vals[max(math.ceil(q * len(vals)) - 1, 0)]
            assert abs(row[col] - exact) <= 0.01 * abs(exact), (seg, col, row[col], exact)


def test_heavy_hitters_match_exact_shares(spark, sf001):
    cur = jobs._current(spark, sf001).filter(F.col("o_custkey").isNotNull())
    n = cur.count()
    shares = {r["o_custkey"]: r["c"] / n for r in cur.groupBy("o_custkey").agg(F.count("*").alias("c")).collect()}
    got = {r["o_custkey"]: r for r in jobs.heavy_hitter_customers(spark, sf001).collect()}
    for k, s in shares.items():
        if s >= 0.01:
            assert k in got
        if s < 0.009:
            assert k not in got
    for k, r in got.items():
        assert abs(r["est_orders"] - shares[k] * n) <= 0.001 * n


def test_full_sample_gives_exact_rates(spark, sf001):
    t = Tables(spark, sf001)
    full = approx.sampled_churn_rate(t.accounts, t.order_headers, jobs._params(), fraction=1.0)
    exact = {r["c_mktsegment"]: r for r in jobs.churn_rate_by_segment(spark, sf001).collect()}
    for r in full.collect():
        e = exact[r["c_mktsegment"]]
        assert r["sampled_buyers"] == e["buyers"] and r["sampled_churned"] == e["churned_customers"]
        assert r["ci_low_pct"] <= r["churn_rate_pct_est"] <= r["ci_high_pct"]
        lo, hi = approx.wilson_interval(r["sampled_churned"], r["sampled_buyers"])
        assert abs(lo * 100 - r["ci_low_pct"]) < 1e-9 and abs(hi * 100 - r["ci_high_pct"]) < 1e-9


def test_classifier_holdout_auc(spark, sf001):
    scored = jobs.churn_classifier(spark, sf001).cache()
    counts = {r["label"]: r["count"] for r in scored.filter("holdout").groupBy("label").count().collect()}
    assert min(counts.values()) >= 100
    assert models.holdout_auc(scored) >= 0.75
    bad = scored.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count()
    assert bad == 0
    assert scored.select("holdout", (F.pmod("c_custkey", F.lit(5)) == 0).alias("h")).filter("holdout != h").count() == 0


def test_clusters_are_a_fixed_point(spark, sf0001):
    prof = jobs.customer_profile(spark, sf0001)
    got = jobs.customer_clusters(spark, sf0001).toPandas()
    feats = models.cluster_features(prof).toPandas().merge(got, on="c_custkey")
    assert len(feats) == len(got) == prof.filter("total_orders >= 1").count()
    assert sorted(got["cluster"].unique()) == [0, 1, 2, 3]
    cents = got.groupby("cluster")[["cx", "cy", "cz"]].first().sort_index().to_numpy()
    pts = feats[["x", "y", "z"]].to_numpy()
    d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == feats["cluster"].to_numpy()).all()
    means = feats.groupby("cluster")[["x", "y", "z"]].mean().sort_index().to_numpy()
    assert np.allclose(means, cents, atol=1e-9)
