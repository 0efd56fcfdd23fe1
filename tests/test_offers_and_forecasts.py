"""Offers and forecasts look only at the past, and order accounts as things turn out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators import models

AS_OF = dt.date(1998, 12, 31)


def next_90_days(spark, base, column):
    end = AS_OF + dt.timedelta(days=90)
    rows = (jobs._current(spark, base).filter((F.col("o_orderdate") > AS_OF) & (F.col("o_orderdate") <= end))
            .groupBy("o_custkey").agg(column.alias("v")).collect())
    return {r["o_custkey"]: float(r["v"] or 0) for r in rows}


def test_forecast_adds_up_and_finds_the_best_buyers(spark, sf001):
    got = {r["c_custkey"]: r["expected_revenue"] for r in jobs.customer_revenue_forecast(spark, sf001).collect()}
    true = next_90_days(spark, sf001, F.sum("o_totalprice"))
    total = sum(true.get(k, 0) for k in got)
    assert all(v >= 0 for v in got.values())
    assert sum(got.values()) == pytest.approx(total, rel=0.15)
    best = sorted(got, key=got.get, reverse=True)[:-(-len(got) // 10)]
    assert sum(true.get(k, 0) for k in best) >= 0.35 * total


def test_offer_targets_are_ranked_and_tell_who_returns(spark, sf001):
    rows = jobs.retention_offer_targets(spark, sf001).orderBy("target_rank").collect()
    assert [r["target_rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r["expected_revenue"], r["c_custkey"]) for r in rows]
    assert order == sorted(order)
    back = next_90_days(spark, sf001, F.count(F.lit(1)))
    gone = [r["churn_probability"] for r in rows if r["c_custkey"] not in back]
    returned = [r["churn_probability"] for r in rows if r["c_custkey"] in back]
    wins = sum((g > b) + (g == b) / 2 for g in gone for b in returned)
    assert wins / (len(gone) * len(returned)) >= 0.75


def test_later_orders_change_nothing(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    orders = jobs._orders(t)
    past = orders.filter(F.col("o_orderdate") <= AS_OF)
    for job in (models.customer_revenue_forecast, models.retention_offer_targets):
        whole = {r["c_custkey"]: r["expected_revenue"] for r in job(t.accounts, orders, AS_OF).collect()}
        cut = {r["c_custkey"]: r["expected_revenue"] for r in job(t.accounts, past, AS_OF).collect()}
        assert whole == pytest.approx(cut)
