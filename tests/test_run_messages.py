"""Messages that announce reports, and saved reports compared."""

import tempfile

import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs


def test_one_message_per_run_also_after_a_rerun(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='lapsewatch-run-')}/messages"
    first = {tuple(r) for r in jobs.report_notifications(spark, sf0001, out=out).collect()}
    again = [tuple(r) for r in jobs.report_notifications(spark, sf0001, out=out).collect()]
    schedule = spark.read.parquet(f"{sf0001}/report_schedule.parquet")
    assert len(again) == schedule.count() and set(again) == first
    message = next(r for r in again if r[0] == "1998-01-05_08-01")
    assert message[1:3] == ("Churn Risk Report - January 05, 1998", "Generated: January 05, 1998 at 08:01")


def test_compared_runs_mirror_each_other_and_stay_as_saved(spark, sf0001):
    out = tempfile.mkdtemp(prefix="lapsewatch-run-")
    there = jobs.compare_report_runs(spark, sf0001, out=out)
    rows = {tuple(r)[:4]: tuple(r)[4:] for r in there.collect()}
    assert {k[0] for k in rows} >= {"segment_churn_summary", "risk_tier_breakdown", "executive_summary"}
    assert all((b or 0) - (a or 0) == change for a, b, change in rows.values())
    runs = [r["run_id"] for r in spark.read.parquet(f"{sf0001}/report_schedule.parquet")
            .orderBy(F.desc("scheduled_at"), F.desc("run_id")).limit(2).collect()]
    back = jobs.compare_report_runs(spark, sf0001, run_a=runs[0], run_b=runs[1], out=out)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in back.collect()} == {k: (b, a, -c) for k, (a, b, c) in rows.items()}
    with pytest.raises(ValueError, match="no-such-run"):
        jobs.compare_report_runs(spark, sf0001, run_a="no-such-run", run_b=runs[0], out=out)
