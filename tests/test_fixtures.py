"""Hand-made rows at the edges of the churn rules, and the report tables of
a TPC-H SF1 run fed through the later report steps."""

import datetime as dt
from decimal import Decimal as D

import pytest

from lapsewatch.operators import alerts, display, segments, summary
from lapsewatch.operators.profile import customer_profile
from lapsewatch.params import ChurnParams
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.schemas import ACCOUNTS, ORDER_HEADERS
from lapsewatch.sources.tables import conform

P = ChurnParams(as_of=dt.date(1998, 12, 31))
T0 = dt.datetime(2000, 1, 1)


def accounts_df(spark, rows):
    data = [(k, f"Customer {k}", seg, 1, D("0.00"), None, None, None, T0) for k, seg in rows]
    return spark.createDataFrame(data, ACCOUNTS)


def orders_df(spark, rows):
    data = [(k, c, "F", price, date, None, None, None, T0 + dt.timedelta(seconds=k), 1)
            for k, c, date, price in rows]
    return spark.createDataFrame(data, ORDER_HEADERS)


@pytest.fixture(scope="module")
def boundary(spark):
    # Made-up accounts and orders, placed at the edges of the churn and tier rules.
    acc = accounts_df(spark, [(1, "BUILDING"), (2, "BUILDING"), (3, "BUILDING"), (4, "MACHINERY"),
                              (5, "MACHINERY"), (6, "MACHINERY"), (7, "HOUSEHOLD"), (8, "HOUSEHOLD"),
                              (9, None), (10, "FURNITURE"), (11, "AUTOMOBILE")])
    d = dt.date
    orders = orders_df(spark, [
        (1, 1, d(1998, 3, 6), D("2000000.00")),
        (2, 2, d(1998, 3, 5), D("1000000.01")),
        (3, 3, d(1998, 3, 5), D("1000000.00")),
        (4, 4, d(1997, 11, 26), D("2000000.00")),
        (5, 5, d(1996, 7, 14), D("1500000.00")),
        (6, 5, d(1997, 11, 25), D("0.01")),
        (7, 6, d(1997, 11, 25), D("1500000.00")),
        (8, 8, d(1997, 1, 30), D("50.00")),
        (9, 8, d(1999, 1, 10), D("50.00")),
        (10, 9, d(1997, 8, 7), None),
        (11, 10, None, D("75.00")),
        (12, 11, d(1998, 1, 1), D("100.00")),
        (13, 99, d(1997, 8, 18), D("10.00")),
    ])
    return customer_profile(acc, current_orders(orders), P.as_of).cache()


def test_profile_edges(boundary):
    rows = {r["c_custkey"]: r for r in boundary.collect()}
    assert len(rows) == 11  # the orphan order belongs to no row
    assert rows[1]["days_since_last_order"] == 300
    assert rows[5]["total_revenue"] == D("1500000.01") and rows[5]["days_since_last_order"] == 401
    assert rows[7]["total_orders"] == 0 and rows[7]["total_revenue"] is None
    assert rows[8]["days_since_last_order"] == -10
    assert rows[9]["total_orders"] == 1 and rows[9]["total_revenue"] is None and rows[9]["c_mktsegment"] is None
    assert rows[10]["total_orders"] == 1 and rows[10]["days_since_last_order"] is None


def test_lapsed_and_silent_rankings(boundary):
    lapsed = [r["c_custkey"] for r in segments.lapsed_customers(boundary, dt.date(1998, 1, 1)).collect()]
    assert lapsed == [7, 9, 4, 5, 6, 10]
    silent = [r["c_custkey"] for r in segments.silent_customers(boundary, P).collect()]
    assert silent == [9, 4, 5, 6, 2, 3, 11]


def test_segment_summary_edges(boundary):
    got = [tuple(r) for r in segments.segment_churn_summary(boundary, P).collect()]
    assert got == [
        (None, 1, None, None, 511, None),
        ("MACHINERY", 3, D("5000000.01"), D("1666666.67"), 401, D("71.43")),
        ("BUILDING", 2, D("2000000.01"), D("1000000.01"), 301, D("28.57")),
        ("AUTOMOBILE", 1, D("100.00"), D("100.00"), 364, D("0.00")),
    ]


def test_tiers_edges(boundary):
    tiers = {r["c_custkey"]: r["churn_risk_tier"] for r in segments.churned_customer_tiers(boundary, P).collect()}
    assert tiers == {2: "MEDIUM", 3: "LOW", 4: "MEDIUM", 5: "HIGH", 6: "LOW", 9: "LOW", 11: "LOW"}
    breakdown = segments.risk_tier_breakdown(boundary, P).collect()
    assert [r["c_mktsegment"] for r in breakdown][-1] is None  # null segment sorts last


def summary_rows(spark, rows):
    schema = ("c_mktsegment string, churned_customers bigint, revenue_at_risk decimal(38,2), "
              "avg_customer_value decimal(38,2), avg_days_silent bigint, pct_of_total_risk decimal(5,2)")
    return spark.createDataFrame(rows, schema)


def test_alert_rules_and_order(spark):
    s = summary_rows(spark, [
        ("A", 1, D("400"), D("1"), 510, D("20.50")),
        ("B", 1, D("300"), D("1"), 510, D("20.51")),
        ("C", 1, D("200"), D("1"), 511, D("20.50")),
        ("D", 1, D("100"), D("1"), 600, D("38.49")),
        ("E", 1, D("0"), D("1"), None, None),
    ])
    got = [(r["alert_no"], r["c_mktsegment"], r["rule"]) for r in alerts.segment_anomalies(s, P).collect()]
    assert got == [(1, "B", "risk_share"), (2, "C", "silence"), (3, "D", "risk_share"), (4, "D", "silence")]
    msgs = [r["message"] for r in alerts.segment_anomalies(s, P).collect()]
    assert msgs[0] == "ALERT: B segment exceeds risk threshold at 20.51% of total revenue at risk."
    assert msgs[1] == ("ALERT: C customers have been silent for 511 days on average - "
                       "exceeds 510 day threshold.")


@pytest.mark.parametrize("rows", [[("A", 1, D("400"), D("1"), 510, D("20.50"))], []])
def test_all_clear(spark, rows):
    got = alerts.segment_anomalies(summary_rows(spark, rows), P).collect()
    assert len(got) == 1
    assert (got[0]["alert_no"], got[0]["rule"], got[0]["c_mktsegment"]) == (1, "none", None)
    assert got[0]["message"] == "No anomalies detected. All segments within normal parameters."
    digest = alerts.alert_digest(alerts.segment_anomalies(summary_rows(spark, rows), P)).first()
    assert digest["alert_count"] == 0 and digest["digest"] == got[0]["message"]


# Segment summary and tier breakdown of a TPC-H SF1 report run (as of
# 1998-12-31), used as fixed inputs to the later report steps.
PUBLISHED_SUMMARY = [
    ("HOUSEHOLD", 8310, D("15757301101.40"), D("1896185.45"), 499, D("20.20")),
    ("FURNITURE", 8238, D("15716134431.66"), D("1907760.92"), 498, D("20.15")),
    ("BUILDING", 8147, D("15584278622.23"), D("1912885.56"), 494, D("19.98")),
    ("MACHINERY", 8183, D("15567929568.70"), D("1902472.15"), 504, D("19.96")),
    ("AUTOMOBILE", 8175, D("15381906309.21"), D("1881578.75"), 501, D("19.72")),
]
PUBLISHED_TIERS = [
    ("AUTOMOBILE", "HIGH", 2453, D("5633634471.53")), ("AUTOMOBILE", "LOW", 2674, D("2723991120.85")),
    ("AUTOMOBILE", "MEDIUM", 3048, D("7024280716.83")), ("BUILDING", "HIGH", 2514, D("5793276805.92")),
    ("BUILDING", "LOW", 2513, D("2538106091.10")), ("BUILDING", "MEDIUM", 3120, D("7252895725.21")),
    ("FURNITURE", "HIGH", 2479, D("5711417156.42")), ("FURNITURE", "LOW", 2593, D("2626115727.89")),
    ("FURNITURE", "MEDIUM", 3166, D("7378601547.35")), ("HOUSEHOLD", "HIGH", 2496, D("5804300183.25")),
    ("HOUSEHOLD", "LOW", 2645, D("2710110531.38")), ("HOUSEHOLD", "MEDIUM", 3169, D("7242890386.77")),
    ("MACHINERY", "HIGH", 2537, D("5865042219.24")), ("MACHINERY", "LOW", 2574, D("2591064624.75")),
    ("MACHINERY", "MEDIUM", 3072, D("7111822724.71")),
]


@pytest.fixture(scope="module")
def published(spark):
    s = summary_rows(spark, PUBLISHED_SUMMARY)
    t = spark.createDataFrame(PUBLISHED_TIERS, "c_mktsegment string, churn_risk_tier string, customers bigint, "
                                               "revenue_at_risk decimal(38,2)")
    return s, t


def test_published_tables_through_report_steps(published):
    s, t = published
    al = alerts.segment_anomalies(s, P)
    assert [r["rule"] for r in al.collect()] == ["none"]
    first = display.segment_display(s).first()
    assert (first["revenue_at_risk"], first["avg_customer_value"], first["pct_of_total_risk"]) == (
        "$15,757,301,101.40", "$1,896,185.45", "20.20%")
    ex = summary.executive_summary(s, t, al).first()
    assert tuple(ex) == (41053, D("78007550033.20"), "HOUSEHOLD", D("20.20"), 12479, D("28807670836.36"), 0)
    dist = [tuple(r) for r in segments.tier_distribution(t).collect()]
    assert dist == [
        ("HIGH", 12479, D("28807670836.36"), D("30.40"), D("36.93")),
        ("LOW", 12999, D("13189388095.97"), D("31.66"), D("16.91")),
        ("MEDIUM", 15575, D("36010491100.87"), D("37.94"), D("46.16")),
    ]


def test_currency_format_negative_and_half_up(spark):
    df = spark.createDataFrame([(D("-1234.50"),), (D("1508527.825"),), (None,)], "v decimal(38,3)")
    got = [r[0] for r in df.select(display.format_currency("v")).collect()]
    assert got == ["$-1,234.50", "$1,508,527.83", None]


def test_declared_schema_rejects_missing_column(spark):
    df = spark.createDataFrame([(1, "x")], "o_orderkey bigint, o_comment string")
    with pytest.raises(ValueError):
        conform(df, "order_headers")


def test_run_labels(spark):
    from lapsewatch.functions.dates import run_labels
    df = spark.createDataFrame([(dt.datetime(2026, 6, 11, 19, 12, 40),)], "ts timestamp_ntz")
    r = df.select(run_labels("ts").alias("l")).first()["l"]
    assert (r["run_id"], r["generated"], r["date_label"]) == (
        "2026-06-11_19-12", "June 11, 2026 at 19:12", "June 11, 2026")
