"""Jobs read all files of a table, and read them anew on every call."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators.quality import is_late


@pytest.fixture
def tables(tmp_path, sf0001):
    """The input tables in a folder of their own, with orders and changes as folders of three files."""
    for name in ("accounts", "segment_ref", "report_schedule", "order_headers", "account_changes"):
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        target = tmp_path / f"{name}.parquet"
        if name in ("order_headers", "account_changes"):
            target.mkdir()
            step = -(-table.num_rows // 3)
            for i in range(3):
                pq.write_table(table.slice(i * step, step), target / f"part-{i}.parquet")
        else:
            pq.write_table(table, target)
    return str(tmp_path)


def test_streams_read_tables_of_several_files(spark, tables, sf0001):
    for job in (jobs.streaming_order_dedup, jobs.streaming_account_upsert, jobs.streaming_churn_summary):
        whole, parts = job(spark, sf0001), job(spark, tables)
        assert whole.count() > 0
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_reports_and_series_follow_their_inputs(spark, tables):
    before = jobs.executive_summary(spark, tables).first()
    dates = jobs.weekly_churn_series(spark, tables).select("as_of").distinct().count()
    os.remove(f"{tables}/order_headers.parquet/part-2.parquet")
    schedule = pq.read_table(f"{tables}/report_schedule.parquet")
    pq.write_table(schedule.slice(0, 10), f"{tables}/report_schedule.parquet")
    after = jobs.executive_summary(spark, tables).first()
    summary = jobs.segment_churn_summary(spark, tables).agg(F.sum("churned_customers")).first()[0]
    assert after.churned_customers == summary != before.churned_customers
    assert jobs.weekly_churn_series(spark, tables).select("as_of").distinct().count() == 10 < dates


def test_a_date_before_any_churn_has_an_all_clear_row(spark, tables):
    early = dt.date(1992, 1, 6)
    pq.write_table(pa.table({"run_id": ["1992-01-06_08-00"], "scheduled_at": [dt.datetime(1992, 1, 6, 8)], "as_of": [early]}),
                   f"{tables}/report_schedule.parquet")
    rows = jobs.weekly_alert_history(spark, tables).collect()
    assert [(r.as_of, r.rule) for r in rows] == [(early, "none")]
    runs = jobs.restartable_schedule_backfill(spark, tables).collect()
    assert [r.run_id for r in runs] == ["1992-01-06_08-00"]


def test_lateness_does_not_depend_on_the_time_zone(spark):
    rows = spark.sql("""select * from values (date'1998-03-25', timestamp_ntz'1998-04-01 00:30:00'),
                        (date'1998-03-25', timestamp_ntz'1998-04-01 00:00:00') as t(o_orderdate, ingested_at)""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r[0] for r in rows.select(is_late()).collect()] == [True, False]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
