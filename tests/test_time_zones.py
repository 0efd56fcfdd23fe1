"""Stored times mean the same in every session time zone, and runs without churn are saved."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.functions.dates import run_labels
from lapsewatch.plans import backfill, compare, report
from lapsewatch.sources.orders import known_at
from lapsewatch.sources.tables import Tables

ZONES = ["UTC", "America/New_York", "Asia/Tokyo"]


@pytest.fixture(params=ZONES)
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_run_labels_show_the_stored_time(spark, zone):
    """02:30 on 5 April 1998 didn't exist in New York."""
    rows = spark.createDataFrame([("1998-04-05 02:30:59",), (None,)], "t string").select(run_labels(F.col("t").cast("timestamp_ntz")).alias("l"))
    assert [tuple(r.l) for r in rows.collect()] == [("1998-04-05_02-30", "April 05, 1998 at 02:30", "April 05, 1998"), (None, None, None)]


def test_rows_landed_around_the_cutoff(spark, zone):
    landed = [dt.datetime(1999, 1, 4, 8) + dt.timedelta(seconds=s) for s in (-50_000, -18_000, -1, 0, 1, 18_000, 50_000)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(landed)], "o_orderkey bigint, ingested_at timestamp_ntz")
    found = known_at(rows, dt.datetime(1999, 1, 4, 8))
    assert sorted(r.o_orderkey for r in found.collect()) == [0, 1, 2, 3]


def orders(spark, *rows):
    """Orders of 100 each: key, account and date."""
    return spark.createDataFrame(rows, "o_orderkey bigint, o_custkey bigint, o_orderdate string").selectExpr(
        "o_orderkey", "o_custkey", "cast(o_orderdate as date) o_orderdate", "cast(100 as decimal(15,2)) o_totalprice")


def test_runs_without_churn_are_saved_and_compared(spark, sf0001):
    accounts, root = Tables(spark, sf0001).accounts.filter("c_custkey <= 2"), tempfile.mkdtemp(prefix="lapsewatch-run-")
    schedule = spark.createDataFrame([("early", dt.date(1997, 1, 6)), ("late", dt.date(1998, 12, 28))], "run_id string, as_of date")
    saved = backfill.backfill(orders(spark, (1, 1, "1997-01-01"), (2, 2, "1997-01-02")), accounts, schedule, root)
    assert sorted((r.run_id, r.churned_customers) for r in saved.collect())[-1] == ("late", 2)
    figures = {(r.table_name, r.measure): (r.value_a, r.value_b) for r in compare.compare_runs(spark, root, "early", "late").collect()}
    assert figures["risk_tier_breakdown", "customers"][0] is None and figures["risk_tier_breakdown", "customers"][1] >= 1


def test_a_run_saved_again_loses_its_old_rows(spark, sf0001):
    """A stop before the run is recorded, then orders that leave no account churned."""
    accounts, root = Tables(spark, sf0001).accounts.filter("c_custkey <= 2"), tempfile.mkdtemp(prefix="lapsewatch-run-")
    schedule = spark.createDataFrame([("run", dt.date(1998, 12, 28))], "run_id string, as_of date")
    tables = backfill.schedule_tables(orders(spark, (1, 1, "1997-01-01")), accounts, backfill.history.Schedule(schedule), backfill.ChurnParams())
    for name, rows in tables.items():
        backfill._write_runs(rows.join(schedule, "as_of").drop("as_of"), root, name, ["run"])
    assert report.read_run(spark, root, "risk_tier_breakdown", "run").count() == 1
    backfill.backfill(orders(spark, (1, 1, "1998-12-01")), accounts, schedule, root)
    assert report.read_run(spark, root, "risk_tier_breakdown", "run").count() == 0
    assert report.read_table(spark, root, "segment_churn_summary").count() == 0


def test_messages_and_profiles_are_alike_in_every_zone(spark, sf0001, zone):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = sorted(map(tuple, jobs.point_in_time_profile(spark, sf0001, as_of="1998-12-31", known_at="1998-06-01 10:00:00").collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, jobs.point_in_time_profile(spark, sf0001, as_of="1998-12-31", known_at="1998-06-01 10:00:00").collect()), key=str) == want
