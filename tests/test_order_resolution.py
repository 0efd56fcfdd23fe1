"""Held orders come out once, wherever the streams are stopped and however their files are cut."""

import tempfile

from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming.common import read_feed
from lapsewatch.streaming.resolution import run_order_resolution
from tests.compare import rows_of_spark, same_rows
from tests.test_streaming import landing


def test_stops_and_changes_out_of_order_alter_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    orders, changes = landing(spark, t.order_headers, "ingested_at", 4), landing(spark, t.account_changes, F.desc("change_id"), 3)

    def run(root, **kw):
        feeds = [read_feed(spark, f"{folder}/*", table, files_per_trigger=1) for folder, table in ((orders, "order_headers"), (changes, "account_changes"))]
        return rows_of_spark(run_order_resolution(*feeds, t.accounts, root, **kw))

    want = rows_of_spark(jobs.streaming_order_resolution(spark, sf0001))
    root = tempfile.mkdtemp(prefix="lapsewatch-resolution-")
    assert want and run(root, stop_after_batches=2) == []
    early = run(root, until="1996-06-30 00:00:00")
    assert len(early) < len(want) and set(early) < set(want)
    assert same_rows(run(root), want) and same_rows(run(root), want)
