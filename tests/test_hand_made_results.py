"""Results worked out by hand for small made-up tables with one edge case in each row."""

import datetime as dt
from decimal import Decimal as D

from lapsewatch import jobs
from lapsewatch.sources import orders as orders_src
from lapsewatch.sources.schemas import ACCOUNT_CHANGES, ACCOUNTS, ORDER_HEADERS, SEGMENT_REF

OPENED = dt.datetime(1992, 1, 1)


def day(text):
    return text and dt.date.fromisoformat(text)


def save(spark, folder, accounts, orders, changes=()):
    """Write the tables: accounts of (key, segment, name), orders of (key, customer, date, price, landed)."""
    tables = {
        "accounts": ([(k, name, seg, 1, D(0), None, None, None, OPENED) for k, seg, name in accounts], ACCOUNTS),
        "order_headers": ([(k, c, "F", price and D(price), day(date), None, None, None, dt.datetime.fromisoformat(landed), 1)
                           for k, c, date, price, landed in orders], ORDER_HEADERS),
        "account_changes": ([(n, k, op, dt.datetime.fromisoformat(at), None, None, None, None) for n, k, op, at in changes], ACCOUNT_CHANGES),
        "segment_ref": ([("BUILDING", "Building", True, day("1990-01-01"), None),
                         ("RETAIL", "Retail", False, day("1990-01-01"), day("1995-12-31"))], SEGMENT_REF)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect() if columns else df.collect()), key=repr)


FEED = [
    (1, 1, "1998-01-01", "10", "1998-01-08"),  # seven days to the second: in time
    (1, 1, "1998-01-01", "10", "1998-01-08"),  # the same row again
    (2, 1, "1998-01-01", "10", "1998-01-08 00:00:01"),  # late
    (2, 1, "1998-01-01", "12", "1998-01-09"),  # late, and takes the place of the one before
    (3, None, None, "10", "1998-01-01"),
    (4, 99, "1998-01-01", None, "1998-01-01"),
    (5, 2, None, None, "1998-01-01"),
    (6, 2, "1998-01-01", None, "1998-01-01"),
    (7, 2, "1999-12-31", "0", "1998-01-01")]


def test_quality_report(spark, tmp_path):
    accounts = [(1, " building", "A"), (2, "Retail", "B"), (3, "WHOLESALE", "C"), (4, None, None), (5, "BUILDING", "D"), (5, "BUILDING", "D")]
    changes = [(1, 50, "I", "1998-01-01"), (2, 50, "U", "1998-01-02"), (2, 50, "U", "1998-01-02"), (3, 60, "U", "1998-01-01"),
               (4, 70, "D", "1998-01-01"), (5, 70, "I", "1998-01-02"), (6, 1, "D", "1998-01-01")]
    found = jobs.data_quality_report(spark, save(spark, tmp_path / "t", accounts, FEED, changes))
    assert rows(found, "table_name", "check_name", "failing_rows", "total_rows") == sorted([
        ("accounts", "null_key", 0, 6), ("accounts", "duplicate_key", 2, 6), ("accounts", "null_segment", 1, 6),
        ("accounts", "unknown_segment", 2, 6), ("accounts", "null_name", 1, 6),
        ("order_headers", "exact_repeat", 1, 9), ("order_headers", "superseded", 1, 9), ("order_headers", "null_customer", 1, 9),
        ("order_headers", "unknown_customer", 1, 9), ("order_headers", "null_date", 2, 9), ("order_headers", "null_price", 3, 9),
        ("order_headers", "late", 2, 9), ("account_changes", "exact_repeat", 1, 7), ("account_changes", "orphan_update", 2, 7)], key=repr)


def test_loaded_orders(spark, tmp_path):
    base = save(spark, tmp_path / "t", [(1, "BUILDING", "A"), (2, None, None)], FEED)
    found = jobs.load_orders(spark, base, str(tmp_path / "out"))
    assert rows(found, "o_orderkey", "o_totalprice", "versions", "valid", "reason") == [
        (1, D("10.00"), 1, True, None), (2, D("12.00"), 2, True, None), (3, D("10.00"), 1, False, "null_customer"),
        (4, None, 1, False, "unknown_customer"), (5, None, 1, False, "null_date"), (6, None, 1, False, "null_price"),
        (7, D("0.00"), 1, True, None)]


def orders(*given):
    """Orders of (customer, date, price), landed on their day unless told."""
    return [(k, c, date, price, *(landed or [date])) for k, (c, date, price, *landed) in enumerate(given)]


def test_orders_of_large_buyers_are_divided(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(orders_src, "ROWS_TOGETHER", 10)
    buyers = [1] * 35 + [9] * 21 + [None] * 11 + [2] * 10
    base = save(spark, tmp_path / "t", [(1, "BUILDING", "A"), (2, None, None)], orders(*((c, "1998-01-01", "1") for c in buyers)))
    headers = spark.read.parquet(f"{base}/order_headers.parquet")
    assert rows(orders_src.large_buyers(headers), "buyer", "parts") == sorted([(1, 4), (9, 3), (None, 2)], key=repr)
    reason = {1: None, 2: None, 9: "unknown_customer", None: "null_customer"}
    found = jobs.load_orders(spark, base, str(tmp_path / "out"))
    assert rows(found, "o_orderkey", "o_custkey", "reason") == sorted([(k, c, reason[c]) for k, c in enumerate(buyers)], key=repr)


def test_survival(spark, tmp_path):
    accounts = [(k, "BUILDING", "A") for k in range(1, 7)] + [(7, None, "A"), (8, "BUILDING", "never buys")]
    feed = orders((1, "1997-01-01", "1"), (1, "1997-01-11", "1"), (2, "1997-01-01", "1"), (2, "1997-01-11", "1"), (3, "1997-01-01", "1"),
                  (4, "1998-12-01", "1"), (5, "1998-12-26", "1"), (7, "1997-01-01", "1"),
                  (6, "1997-01-01", "1"), (6, "1997-01-31", "1"), (6, "1999-02-01", "1"))  # the last comes after the report date
    found = rows(jobs.survival_curve(spark, save(spark, tmp_path / "t", accounts, feed)), "c_mktsegment", "t_days", "at_risk", "events", "survival")
    assert [r[:4] for r in found] == [("BUILDING", 0, 6, 1), ("BUILDING", 10, 4, 2), ("BUILDING", 30, 2, 1), (None, 0, 1, 1)]
    assert all(abs(r[4] - s) < 1e-12 for r, s in zip(found, [5 / 6, 5 / 12, 5 / 24, 0]))


def test_moves_between_tiers(spark, tmp_path):
    feed = orders((1, "1997-01-01", "2000000"), (2, "1998-07-15", "1"), (3, "1998-01-10", "1200000"), (4, "1997-01-01", "10"),
                  (4, "1998-10-01", "10"), (5, "1999-01-05", "1"), (6, "1997-06-01", "2000000"))
    found = jobs.tier_transitions(spark, save(spark, tmp_path / "t", [(k, "BUILDING", "A") for k in range(1, 8)], feed))
    assert rows(found, "from_state", "to_state", "accounts") == [
        ("ACTIVE", "MEDIUM", 1), ("HIGH", "HIGH", 1), ("LOW", "ACTIVE", 1), ("MEDIUM", "HIGH", 1), ("NEW", "ACTIVE", 1)]


def test_restated_summary(spark, tmp_path):
    accounts = [(1, "BUILDING", "A"), (2, "BUILDING", "B"), (3, "MACHINERY", "C"), (4, "FURNITURE", "D"), (5, "HOUSEHOLD", "E")]
    feed = orders((1, "1997-01-01", "100"), (2, "1997-01-01", "40"), (2, "1998-11-01", "1", "1999-01-05"),
                  (3, "1997-02-01", "70", "1999-01-04 08:00:01"), (4, "1997-01-01", "30"), (4, "1998-12-01", "1", "1999-01-05"),
                  (5, "1997-03-01", "20", "1999-01-04 08:00:00"))
    feed.append((0, 1, "1997-01-01", "150", "1999-02-01"))  # corrects the first order
    found = jobs.late_data_restatement(spark, save(spark, tmp_path / "t", accounts, feed))
    assert rows(found, "c_mktsegment", "churned_known", "churned_final", "revenue_known", "revenue_final", "revenue_change") == [
        ("BUILDING", 2, 1, D("140.00"), D("150.00"), D("10.00")), ("FURNITURE", 1, None, D("30.00"), None, D("-30.00")),
        ("HOUSEHOLD", 1, 1, D("20.00"), D("20.00"), D("0.00")), ("MACHINERY", None, 1, None, D("70.00"), D("70.00"))]
