"""Invariants between queries, and exactness of the rounding helpers."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.functions.numeric import mean, percent, rounded_ratio
from lapsewatch.operators import segments
from lapsewatch.operators.profile import customer_profile
from lapsewatch.params import ChurnParams
from lapsewatch.plans import history
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.tables import Tables
from tests.compare import rows_of_spark, same_rows


def test_tiers_add_up_to_segments(spark, odd):
    summary = {r["c_mktsegment"]: r for r in jobs.segment_churn_summary(spark, odd).collect()}
    sums = {}
    for r in jobs.risk_tier_breakdown(spark, odd).collect():
        n, rev = sums.get(r["c_mktsegment"], (0, None))
        if r["revenue_at_risk"] is not None:
            rev = (rev or 0) + r["revenue_at_risk"]
        sums[r["c_mktsegment"]] = (n + r["customers"], rev)
    assert set(sums) == set(summary)
    for seg, (n, rev) in sums.items():
        assert n == summary[seg]["churned_customers"] and rev == summary[seg]["revenue_at_risk"]


def test_repartitioning_changes_nothing(spark, odd):
    t = Tables(spark, odd)
    p = ChurnParams()
    base = segments.segment_churn_summary(customer_profile(t.accounts, current_orders(t.order_headers), p.as_of), p)
    shuffled = t.order_headers.repartition(7, F.rand(3))
    other = segments.segment_churn_summary(
        customer_profile(t.accounts.repartition(3), current_orders(shuffled), p.as_of), p)
    assert rows_of_spark(base) == rows_of_spark(other)


def test_each_week_equals_a_one_date_summary(spark, odd):
    t = Tables(spark, odd)
    orders = current_orders(t.order_headers)
    dates = [dt.date(1998, 1, 5), dt.date(1998, 7, 6), dt.date(1999, 3, 29)]
    series = history.segment_churn_at(orders, t.accounts, dates)
    for d in dates:
        upto = orders.filter(F.col("o_orderdate") <= F.lit(d))
        prof = customer_profile(t.accounts, upto, d)
        want = rows_of_spark(segments.segment_churn_summary(prof, ChurnParams(as_of=d)))
        got = rows_of_spark(series.filter(F.col("as_of") == F.lit(d)).drop("as_of"))
        assert same_rows(got, want), d


def _half_up(num: int, den: int, scale: int) -> Decimal:
    q = Decimal(num) / Decimal(den)
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_rounded_ratio_is_exact(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(-10 ** 17, 10 ** 17), rng.randint(1, 10 ** 6)) for _ in range(3000)]
    # Exact ties and near-ties at the rounding digit.
    pairs += [(2 * k + 1, 2) for k in range(-50, 50)] + [(10 ** 16 + 5, 1000), (-(10 ** 16) - 5, 1000), (0, 7)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d in pairs], "n decimal(38,0), d decimal(38,0)")
    got = df.select("n", "d", rounded_ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        assert row["r"] == _half_up(int(row["n"]), int(row["d"]), 2), (row["n"], row["d"], row["r"])


def test_mean_and_percent_helpers(spark):
    df = spark.createDataFrame([(Decimal("3017055.65"), 2, Decimal("100.00"), Decimal("300.00"))],
                               "s decimal(38,2), n bigint, part decimal(38,2), total decimal(38,2)")
    r = df.select(mean("s", "n", 2).alias("m"), percent("part", "total").alias("p")).first()
    assert r["m"] == Decimal("1508527.83") and r["p"] == Decimal("33.33")
    zero = spark.createDataFrame([(Decimal("1.00"), Decimal("0.00"))], "part decimal(38,2), total decimal(38,2)")
    assert zero.select(percent("part", "total").alias("p")).first()["p"] is None


def test_top_fraction_sum_matches_brute_force(spark):
    import math as m

    from lapsewatch.operators.concentration import top_fraction_sum
    # Generated values: three large groups (one null), many ties, one tiny group.
    df = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 3).cast("string")).alias("g"),
        ((F.col("id") * 7919) % 5000 / 100).cast("decimal(38,2)").alias("v"))
    df = df.unionByName(spark.createDataFrame([("tiny", Decimal("5.00")), ("tiny", Decimal("1.00"))],
                                              "g string, v decimal(38,2)"))
    got = {r["g"]: r for r in top_fraction_sum(df, "g", "v", 0.1).collect()}
    pdf = df.toPandas()
    for g, grp in pdf.groupby(pdf["g"].fillna("<null>")):
        vals = sorted(grp["v"], reverse=True)
        k = m.ceil(len(vals) * 0.1)
        row = got[None if g == "<null>" else g]
        assert row["k"] == k and row["top"] == sum(vals[:k]) and row["total"] == sum(vals)


def test_returned_customers_match_flows(spark, odd):
    back = {r["as_of"]: r["returned_customers"] for r in jobs.weekly_reactivation_series(spark, odd).collect()}
    flows = {r["as_of"]: r["returned"] for r in jobs.weekly_churn_flows(spark, odd).collect()}
    assert back == flows
