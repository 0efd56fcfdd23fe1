"""Saved runs: reruns replace only their own rows, restarts resume exactly."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.params import ChurnParams
from lapsewatch.plans import backfill, report
from lapsewatch.sources import incremental
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.tables import MissingColumnError, Tables
from tests.compare import rows_of_spark, same_rows


def fresh_dir():
    return tempfile.mkdtemp(prefix="lapsewatch-run-")


def test_snapshot_rerun_replaces_only_its_run(spark, sf0001):
    root = fresh_dir()
    t = Tables(spark, sf0001)
    report.report_snapshot(t.accounts, t.order_headers, ChurnParams(as_of="1998-12-31"), "run-a", root)
    report.report_snapshot(t.accounts, t.order_headers, ChurnParams(as_of="1998-06-30"), "run-b", root)
    before_b = rows_of_spark(report.read_run(spark, root, "segment_churn_summary", "run-b"))
    # Rerun run-a at a date before any order: nothing is churned, so the
    # summary and tier tables of run-a must become empty.
    counts = report.report_snapshot(t.accounts, t.order_headers, ChurnParams(as_of="1990-01-01"), "run-a", root)
    got = {r["table_name"]: r["row_count"] for r in counts.collect()}
    assert got["segment_churn_summary"] == 0
    assert got["risk_tier_breakdown"] == 0
    assert got["segment_anomalies"] == 1 and got["executive_summary"] == 1
    assert report.read_table(spark, root, "segment_churn_summary").filter(F.col("run_id") == "run-a").count() == 0
    after_b = rows_of_spark(report.read_run(spark, root, "segment_churn_summary", "run-b"))
    assert same_rows(before_b, after_b)


def test_weekly_report_fails_before_saving_on_missing_column(spark, sf0001):
    src = fresh_dir()
    for name in ("accounts", "order_headers"):
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if name == "order_headers":
            df = df.drop("o_totalprice")
        df.write.parquet(f"{src}/{name}.parquet")
    out = os.path.join(fresh_dir(), "reports")
    with pytest.raises(MissingColumnError):
        jobs.weekly_churn_report(spark, src, out=out)
    assert not os.path.exists(out)


def test_weekly_report_equals_executive_summary(spark, sf0001):
    out = fresh_dir()
    got = jobs.weekly_churn_report(spark, sf0001, out=out, started_at="1999-01-04 08:03:59").collect()
    want = jobs.executive_summary(spark, sf0001).collect()
    assert got[0]["run_id"] == "1999-01-04_08-03"
    assert tuple(got[0])[1:] == tuple(want[0])


def test_backfill_resumes_after_a_stop(spark, sf0001):
    t = Tables(spark, sf0001)
    orders = current_orders(t.order_headers)
    whole = rows_of_spark(backfill.backfill(orders, t.accounts, t.report_schedule, fresh_dir(), chunk_size=8))
    root = fresh_dir()
    backfill.backfill(orders, t.accounts, t.report_schedule, root, chunk_size=8, stop_after_chunks=2)
    done_first = {r["run_id"] for r in backfill.completed_runs(spark, root).collect()}
    assert 0 < len(done_first) < len(whole)
    resumed = rows_of_spark(backfill.backfill(orders, t.accounts, t.report_schedule, root, chunk_size=8))
    assert same_rows(whole, resumed)
    records = backfill.completed_runs(spark, root)
    assert records.count() == records.select("run_id").distinct().count() == len(whole)


def test_incremental_load_resumes_and_matches_current_orders(spark, sf0001):
    t = Tables(spark, sf0001)
    want = rows_of_spark(current_orders(t.order_headers))
    root = fresh_dir()
    incremental.incremental_order_load(t.order_headers, root, batches_per_step=50, max_steps=2)
    first = incremental.last_committed_batch(spark, root)
    assert first is not None
    got = rows_of_spark(incremental.incremental_order_load(t.order_headers, root, batches_per_step=50))
    assert same_rows(got, want)
    # Merging batch by batch gives the same table as merging in larger steps.
    one_by_one = fresh_dir()
    small = t.order_headers.filter(F.col("batch_no").between(300, 315))
    step1 = rows_of_spark(incremental.incremental_order_load(small, one_by_one, batches_per_step=1))
    assert same_rows(step1, rows_of_spark(current_orders(small)))


def test_account_merge_applies_each_change_once(spark, sf0001):
    from lapsewatch.sources.changes import upsert_accounts
    from lapsewatch.streaming.accounts import AccountTable
    t = Tables(spark, sf0001)
    table = AccountTable(spark, fresh_dir())
    table.initialise(t.accounts)
    table.merge(t.account_changes)
    once = rows_of_spark(table.current())
    # Re-sending the whole feed (and re-seeding) leaves the table unchanged.
    table.initialise(t.accounts)
    table.merge(t.account_changes)
    assert same_rows(rows_of_spark(table.current()), once)
    assert same_rows(once, rows_of_spark(upsert_accounts(t.accounts, t.account_changes)))


def files_of(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs
            if f.endswith(".parquet")}


def test_stop_in_the_middle_of_a_write_loses_nothing(spark, sf0001):
    headers = Tables(spark, sf0001).order_headers
    root = fresh_dir()
    incremental.incremental_order_load(headers, root, batches_per_step=50, max_steps=2)
    before = files_of(root)
    shown = rows_of_spark(incremental.loaded_orders(spark, root))
    # What a stopped step leaves: rows written, the step not noted.
    step = sorted(r[0] for r in headers.select("batch_no").distinct().collect())[149]
    current_orders(headers).limit(10).write.parquet(f"{incremental.order_path(root)}/rows/step={step}")
    assert same_rows(rows_of_spark(incremental.loaded_orders(spark, root)), shown)
    got = incremental.incremental_order_load(headers, root, batches_per_step=50)
    assert same_rows(rows_of_spark(got), rows_of_spark(current_orders(headers)))
    # Steps add files and leave those of earlier steps as they were.
    after = files_of(root)
    assert all(after[f] == t for f, t in before.items())


def test_a_step_counts_once(spark):
    from lapsewatch.sources.steps import last_step, read_steps, save_step
    path = fresh_dir()
    assert last_step(spark, path) is None and read_steps(spark, path, "n bigint").count() == 0
    for step, n in ((-1, 1), (0, 2), (0, 99), (5, 3), (4, 99)):
        save_step(spark.createDataFrame([(n,)], "n bigint"), path, step)
    assert {tuple(r) for r in read_steps(spark, path, "n bigint").collect()} == {(1, -1), (2, 0), (3, 5)}
