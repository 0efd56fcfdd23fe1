"""Changes of level, seasonal anomalies, counts over windows, and alarms of silence."""

import datetime as dt
import itertools
import re
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch import jobs
from lapsewatch.operators.any_window import active_accounts, report_windows, save_daily_summaries
from lapsewatch.operators.change_points import best_split, weekly_lapses
from lapsewatch.operators.seasonal import seasonal_segment_anomalies
from lapsewatch.params import ChurnParams
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.tables import Tables
from lapsewatch.streaming import silence
from lapsewatch.streaming.common import read_feed
from lapsewatch.streaming.silence import follow, run_silence_alarms
from tests.compare import duck, rows_of_duck, rows_of_spark, same_rows
from tests.test_streaming import landing

DAY = 86_400_000_000


def cost_of(values, starts):
    n = len(values)
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0
    return sum(((part := values[a:b]) - part.mean()).dot(part - part.mean()) for a, b in zip(starts, [*starts[1:], n])) + price * (len(starts) - 1)


def test_best_split_equals_trying_every_split():
    rng = np.random.default_rng(1)
    series = [np.repeat(rng.integers(0, 40, 3), rng.integers(1, 5, 3)) + rng.integers(0, 4) * rng.random(1).round() for _ in range(60)]
    series += [np.array([5.0]), np.zeros(8), np.array([1.0, 9.0]), np.full(10, 3.0), rng.integers(0, 5, 11), rng.integers(0, 1000, 11)]
    for values in (np.asarray(s, float) for s in series):
        n = len(values)
        every = [[0, *inner] for k in range(n) for inner in itertools.combinations(range(1, n), k)]
        least = min(cost_of(values, s) for s in every)
        starts, cost = best_split(values)
        assert cost == pytest.approx(least, abs=1e-6) and cost_of(values, starts) == pytest.approx(least, abs=1e-6)
        assert len(starts) == min(len(s) for s in every if cost_of(values, s) <= least + 1e-9)


def test_lapses_are_those_of_every_single_day(spark, sf0001):
    t = Tables(spark, sf0001)
    got = rows_of_spark(weekly_lapses(current_orders(t.order_headers), t.accounts, ChurnParams(as_of="1997-06-30")))
    want = rows_of_duck(duck(sf0001), """
        WITH cur AS (SELECT o_custkey, o_orderdate FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1),
        days AS (SELECT unnest(generate_series(DATE '1992-01-01', DATE '1997-06-29', INTERVAL 1 DAY))::DATE AS day),
        state AS (SELECT c_custkey, upper(trim(c_mktsegment)) AS s, day, day - max(o_orderdate) > 300 AS churned
                  FROM days JOIN cur ON o_orderdate <= day JOIN accounts ON o_custkey = c_custkey GROUP BY c_custkey, s, day),
        lapses AS (SELECT s, date_trunc('week', day)::DATE AS week FROM (SELECT *, lag(churned) OVER (PARTITION BY c_custkey ORDER BY day) AS before FROM state)
                   WHERE churned AND before IS NOT TRUE),
        weeks AS (SELECT s, unnest(generate_series(min(week), DATE '1997-06-23', INTERVAL 7 DAY))::DATE AS week FROM lapses GROUP BY s)
        SELECT w.s, w.week, count(l.week) FROM weeks w LEFT JOIN lapses l ON w.s IS NOT DISTINCT FROM l.s AND w.week = l.week GROUP BY ALL""")
    assert same_rows(got, want) and len(got) > 100


def test_change_points_cover_all_weeks(spark, sf0001):
    rows = jobs.churn_change_points(spark, sf0001).toPandas()
    for _, of in rows.groupby("c_mktsegment", dropna=False):
        of = of.sort_values("week")
        starts = np.flatnonzero(np.diff(of["piece"], prepend=0)).tolist()
        assert of["piece"].is_monotonic_increasing and of["piece"].iloc[0] == 1 and of["cost"].nunique() == 1
        assert of["cost"].iloc[0] == pytest.approx(cost_of(of["lapses"].to_numpy(float), starts), abs=1e-3)


def test_a_jump_is_found_and_a_yearly_peak_is_not(spark):
    rng = np.random.default_rng(2)
    months = [dt.date(1992 + m // 12, m % 12 + 1, 1) for m in range(84)]
    rows = [(segment, month, float(round(1e6 * 1.01 ** k * (3 if month.month == 12 else 1) * rng.uniform(0.97, 1.03) * (jump if k == 50 else 1), 2)))
            for segment, jump in (("UP", 1.8), ("DOWN", 0.5), (None, 1)) for k, month in enumerate(months)]
    table = spark.createDataFrame(rows, "c_mktsegment string, month date, revenue double")
    found = {(r.c_mktsegment, r.month): r.anomaly for r in seasonal_segment_anomalies(table, 8).collect() if r.anomaly}
    assert found == {("UP", months[50]): "high", ("DOWN", months[50]): "low"}
    steady = spark.createDataFrame([("S", month, 100.0) for month in months], "c_mktsegment string, month date, revenue double")
    assert {(r.score, r.expected_revenue) for r in seasonal_segment_anomalies(steady).collect()} == {(None, 100.0)}


def test_any_window_is_near_the_exact_count(spark, sf001):
    t, path = Tables(spark, sf001), tempfile.mkdtemp(prefix="lapsewatch-run-")
    orders = current_orders(t.order_headers)
    save_daily_summaries(orders, path)
    summaries = spark.read.parquet(path)
    assert summaries.count() == summaries.select("o_orderdate").distinct().count()
    odd = spark.createDataFrame([("1980-01-01", "1980-12-31"), ("1995-05-05", "1995-05-04"), ("1992-01-01", "1999-12-31")], "a string, b string")
    windows = report_windows(t.report_schedule).union(odd.selectExpr("cast(a as date)", "cast(b as date)"))
    got = {(r.from_date, r.to_date): r.active_accounts for r in active_accounts(summaries, windows.union(windows)).collect()}
    assert len(got) == windows.count()
    pairs = orders.filter("o_custkey is not null and o_orderdate is not null").select("o_custkey", "o_orderdate").distinct().toPandas()
    for (a, b), count in got.items():
        exact = pairs[(pairs["o_orderdate"] >= a) & (pairs["o_orderdate"] <= b)]["o_custkey"].nunique()
        assert abs(count - exact) <= 0.05 * exact
    alone = active_accounts(summaries, windows.filter("from_date = '1992-01-01'")).collect()
    assert [r.active_accounts for r in alone] == [got[dt.date(1992, 1, 1), dt.date(1999, 12, 31)]]


def test_returning_customers_are_sorted_once(spark, sf0001):
    """Every sort holds a task's rows in memory, so there is one, of the orders summed per report date."""
    plan = jobs.weekly_reactivation_series(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Window .*custkey", plan)) == 1
    assert re.search(r"Window .*custkey.*Aggregate \[o_custkey#\w+, pos#\w+\]", plan, re.DOTALL)


def test_alarms_after_a_restart_are_those_of_one_run(spark, sf0001):
    headers = Tables(spark, sf0001).order_headers
    folder, root = landing(spark, headers, "ingested_at", 5), tempfile.mkdtemp(prefix="lapsewatch-feed-")
    stream = lambda: read_feed(spark, f"{folder}/*", "order_headers", files_per_trigger=1)
    before = run_silence_alarms(stream(), root, stop_after_batches=2).count()
    after = rows_of_spark(run_silence_alarms(stream(), root))
    assert 0 < before < len(after)
    assert same_rows(after, rows_of_spark(jobs.streaming_silence_alarms(spark, sf0001)))


def test_an_alarm_is_raised_without_a_row_of_the_account(spark):
    """Account 1 orders once; only rows of others, or of nobody, move the time on."""
    rows = [(1, 1, "1995-01-01", "1995-01-02 10:00:00"), (2, 2, "1995-10-27", "1995-10-28 00:00:00"), (3, None, None, "1995-10-29 00:00:00"),
            (4, 3, "1990-01-01", "1995-10-30 09:00:00"), (5, 1, "1995-10-29", "1995-10-31 12:00:00")]
    headers = spark.createDataFrame(rows, "o_orderkey bigint, o_custkey bigint, d string, t string").selectExpr(
        "o_orderkey", "o_custkey", "cast(d as date) o_orderdate", "cast(t as timestamp_ntz) ingested_at")
    folder, root = landing(spark, headers, "ingested_at", 5), tempfile.mkdtemp(prefix="lapsewatch-feed-")
    stream = lambda: read_feed(spark, f"{folder}/*", "order_headers", files_per_trigger=1)
    assert run_silence_alarms(stream(), root, stop_after_batches=2).count() == 0
    silent, late = (1, dt.datetime(1995, 10, 29), dt.date(1995, 1, 1)), (3, dt.datetime(1995, 10, 30, 9), dt.date(1990, 1, 1), None)
    assert sorted(map(tuple, run_silence_alarms(stream(), root, stop_after_batches=2).collect())) == [(*silent, None), late]
    assert sorted(map(tuple, run_silence_alarms(stream(), root).collect())) == [(*silent, dt.datetime(1995, 10, 31, 12)), late]


def test_alarms_whose_moment_is_a_landing():
    """Wherever the orders are divided into steps, the alarms are the same."""
    orders = [(5 * DAY, 0), (311 * DAY, 10), (400 * DAY, 20), (400 * DAY, 350), (651 * DAY, 100), (651 * DAY, 640), (952 * DAY, 1)]
    whole = follow(orders, 300)[0]
    assert {k: v for k, v in whole.items() if v[1] != k} == {301 * DAY: (0, 400 * DAY), 941 * DAY: (640, None)}
    for cut in range(1, len(orders)):
        first, state = follow(orders[:cut], 300)
        joined = first | follow(orders[cut:], 300, *state)[0]
        assert {k: v for k, v in joined.items() if v[1] != k} == {k: v for k, v in whole.items() if v[1] != k}


def test_accounts_share_state_and_fall_silent_one_by_one(spark, monkeypatch):
    """Account 1 orders in every step, which must not keep the others of its group from falling silent."""
    monkeypatch.setattr(silence, "GROUPS", 2)
    start = dt.date(1995, 1, 1)
    rows = [(k, k, start + dt.timedelta(days=k)) for k in range(2, 12)] + [(100 + k, 1, start + dt.timedelta(days=100 * k)) for k in range(1, 6)]
    headers = spark.createDataFrame([(*r, dt.datetime.combine(r[2], dt.time(12))) for r in rows],
                                    "o_orderkey bigint, o_custkey bigint, o_orderdate date, ingested_at timestamp_ntz")
    folder, root = landing(spark, headers, "ingested_at", 5), tempfile.mkdtemp(prefix="lapsewatch-feed-")
    found = run_silence_alarms(read_feed(spark, f"{folder}/*", "order_headers", files_per_trigger=1), root).collect()
    assert sorted(map(tuple, found)) == [(k, dt.datetime(1995, 1, 1) + dt.timedelta(days=k + 301), start + dt.timedelta(days=k), None) for k in range(2, 12)]
    assert spark.read.format("statestore").load(f"{root}/_checkpoint").count() == 2


def test_orders_left_out_change_no_alarm():
    rng = np.random.default_rng(3)
    for _ in range(200):
        orders = [(int(t) * DAY // 2, int(d)) for t, d in zip(rng.integers(0, 3000, 12), rng.integers(0, 1500, 12))]
        batch = pa.RecordBatch.from_pylist([{"o_custkey": 2**60 + 1, "day": day, "landed": landed} for landed, day in orders] + [{"landed": 2**60}],
                                           schema=pa.schema({"o_custkey": pa.int64(), "day": pa.int32(), "landed": pa.int64()}))
        *kept, clock = [row for part in silence.newest_orders(iter([batch])) for row in part.to_pylist()]
        assert clock == {"o_custkey": None, "day": None, "landed": 2**60}
        assert {row["o_custkey"] for row in kept} == {2**60 + 1}
        days = [row["day"] for row in kept]
        assert days == sorted(set(days))

        def alarms(rows):
            changes, (last_day, raised, _) = follow(rows, 300)
            if raised is None:
                changes[(last_day + 301) * DAY] = (last_day, None)
            return {k: v for k, v in changes.items() if v[1] != k}

        assert alarms([(row["landed"], row["day"]) for row in kept]) == alarms(orders)
