"""Outcomes of offers: deciles by hand, and totals that don't depend on the model."""

import datetime as dt
from decimal import Decimal

import pytest

from lapsewatch import jobs
from lapsewatch.operators.outcomes import by_decile, spent_after
from tests.compare import duck


def test_deciles_and_days_after(spark):
    day = dt.date(1998, 12, 31)
    orders = spark.createDataFrame(
        [(1, day, Decimal(5)), (1, day + dt.timedelta(1), Decimal(7)), (1, day + dt.timedelta(90), None), (2, day + dt.timedelta(91), Decimal(9)),
         (3, day + dt.timedelta(90), None), (None, day + dt.timedelta(3), Decimal(1)), (2, None, Decimal(1))],
        "o_custkey bigint, o_orderdate date, o_totalprice decimal(15,2)")
    spent = spent_after(orders, day, 90)
    assert {tuple(r) for r in spent.collect()} == {(1, Decimal("7.00")), (3, Decimal("0.00"))}
    targets = spark.createDataFrame([(rank, rank, 1.0) for rank in range(1, 13)], "target_rank bigint, c_custkey bigint, expected_revenue double")
    got = {r.decile: (r.accounts, r.ordered_again, r.revenue) for r in by_decile(targets, spent).collect()}
    assert got[1] == (1, 1, Decimal("7.00")) and got[3] == (1, 1, Decimal("0.00")) and got[10] == (2, 0, Decimal("0.00"))
    assert sum(n for n, _, _ in got.values()) == 12 and sorted(got) == list(range(1, 11))
    assert sorted(r.decile for r in by_decile(targets.filter("target_rank <= 3"), spent).collect()) == [4, 7, 10]


def test_totals_are_those_of_all_targets(spark, sf001):
    rows = jobs.offer_outcomes(spark, sf001).collect()
    keys = [r.c_custkey for r in jobs.retention_offer_targets(spark, sf001).select("c_custkey").collect()]
    again, revenue = duck(sf001).execute("""
        WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1)
        SELECT count(DISTINCT o_custkey), coalesce(sum(o_totalprice), 0) FROM cur
        WHERE o_orderdate > DATE '1998-12-31' AND o_orderdate <= DATE '1999-03-31' AND list_contains(?, o_custkey)""", [keys]).fetchone()
    assert (sum(r.accounts for r in rows), sum(r.ordered_again for r in rows), sum(r.revenue for r in rows)) == (len(keys), again, revenue)
    assert [r.decile for r in sorted(rows, key=lambda r: -r.expected_revenue / r.accounts)] == pytest.approx(range(1, 11))
