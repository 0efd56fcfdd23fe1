"""Streaming jobs: stopped and restarted streams end where one run would."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.params import ChurnParams
from lapsewatch.sources.changes import upsert_accounts
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming.accounts import streaming_account_upsert
from lapsewatch.streaming.common import read_feed
from lapsewatch.streaming.orders import churn_summary, daily_totals, run_order_feed, run_order_totals
from tests.compare import rows_of_spark, same_rows


def landing(spark, df, key, parts):
    """Write ``df`` as ``parts`` files under a new folder, in ``key`` order."""
    folder = tempfile.mkdtemp(prefix="lapsewatch-landing-")
    bucketed = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for p in range(1, parts + 1):
        bucketed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")
    return folder


def test_order_feed_restart_matches_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    headers = t.order_headers
    folder = landing(spark, headers, "ingested_at", 6)
    stream = lambda: read_feed(spark, f"{folder}/*", "order_headers", files_per_trigger=1)
    root = tempfile.mkdtemp(prefix="lapsewatch-feed-")
    run_order_feed(stream(), root, stop_after_batches=2)
    want = rows_of_spark(current_orders(headers))
    assert same_rows(rows_of_spark(run_order_feed(stream(), root)), want)


def test_order_totals_restart_matches_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    headers = t.order_headers
    # Half of the rows arrive in another order than they landed, so older versions come after newer ones.
    folder = landing(spark, headers, F.when(F.col("o_orderkey") % 2 == 0, F.hash("ingested_at")).otherwise(F.hash("o_orderkey", "batch_no")), 5)
    stream = lambda: read_feed(spark, f"{folder}/*", "order_headers", files_per_trigger=1)
    root = tempfile.mkdtemp(prefix="lapsewatch-totals-")
    run_order_totals(stream(), root, stop_after_batches=2)
    totals = run_order_totals(stream(), root)
    dated = current_orders(headers).filter(F.col("o_orderdate").isNotNull())
    want_daily = dated.groupBy("o_orderdate").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").cast("decimal(38,2)").alias("revenue"))
    assert same_rows(rows_of_spark(daily_totals(totals)), rows_of_spark(want_daily))
    p = ChurnParams()
    got = rows_of_spark(churn_summary(totals, t.accounts, p))
    assert same_rows(got, rows_of_spark(jobs.segment_churn_summary(spark, sf0001)))


def test_account_feed_out_of_order_and_restart(spark, sf0001):
    t = Tables(spark, sf0001)
    changes = t.account_changes
    # Arrival order: by change_id descending, so later changes often come first.
    folder = landing(spark, changes, F.desc("change_id"), 5)
    stream = lambda: read_feed(spark, f"{folder}/*", "account_changes", files_per_trigger=1)
    root = tempfile.mkdtemp(prefix="lapsewatch-accounts-")
    streaming_account_upsert(t.accounts, stream(), root, stop_after_batches=2)
    got = streaming_account_upsert(t.accounts, stream(), root)
    assert same_rows(rows_of_spark(got), rows_of_spark(upsert_accounts(t.accounts, changes)))
