"""Random small inputs: the profile, segment summary and tiers agree with a
plain-Python computation of the same rules."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from lapsewatch.operators import segments
from lapsewatch.operators.profile import customer_profile
from lapsewatch.params import ChurnParams
from lapsewatch.sources.orders import current_orders
from lapsewatch.sources.schemas import ACCOUNTS, ORDER_HEADERS

P = ChurnParams(as_of=dt.date(1998, 12, 31))
DAY0 = dt.date(1996, 1, 1)
T0 = dt.datetime(1999, 6, 1)
SEGMENTS = [" building", "BUILDING", "Machinery ", None, "RETAIL"]

# Made-up orders: (order key, customer, day offset or None, cents or None, landing second).
order = st.tuples(st.integers(1, 12), st.integers(1, 7),
                  st.one_of(st.none(), st.integers(0, 1300)),
                  st.one_of(st.none(), st.integers(0, 300_000_000)),
                  st.integers(0, 5))


def q2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute(accounts, orders):
    latest = {}
    for k, c, d, cents, sec in orders:
        if k not in latest or sec > latest[k][4]:
            latest[k] = (k, c, d, cents, sec)
    prof = {}
    for key, seg in accounts:
        mine = [o for o in latest.values() if o[1] == key]
        prices = [Decimal(o[3]) / 100 for o in mine if o[3] is not None]
        dates = [DAY0 + dt.timedelta(days=o[2]) for o in mine if o[2] is not None]
        last = max(dates) if dates else None
        prof[key] = dict(seg=seg.strip().upper() if seg is not None else None, n=len(mine),
                         rev=sum(prices) if prices else None,
                         days=(P.as_of - last).days if last else None)
    churned = {k: v for k, v in prof.items() if v["n"] >= 1 and v["days"] is not None and v["days"] > 300}
    by_seg = {}
    for v in churned.values():
        by_seg.setdefault(v["seg"], []).append(v)
    total = sum((sum((x["rev"] for x in vs if x["rev"] is not None), Decimal(0)) for vs in by_seg.values()),
                Decimal(0))
    any_rev = any(x["rev"] is not None for vs in by_seg.values() for x in vs)
    summary = set()
    for seg, vs in by_seg.items():
        revs = [x["rev"] for x in vs if x["rev"] is not None]
        rev = sum(revs) if revs else None
        avg = q2(sum(revs) / len(revs)) if revs else None
        days = int((Decimal(sum(x["days"] for x in vs)) / len(vs)).quantize(Decimal(1), rounding=ROUND_HALF_UP))
        pct = q2(rev * 100 / total) if rev is not None and any_rev and total != 0 else None
        summary.add((seg, len(vs), rev, avg, days, pct))
    tiers = {}
    for v in churned.values():
        r = v["rev"]
        if v["days"] > 400 and r is not None and r > Decimal("1500000"):
            t = "HIGH"
        elif 300 <= v["days"] <= 400 and r is not None and r > Decimal("1000000"):
            t = "MEDIUM"
        else:
            t = "LOW"
        n, s = tiers.get((v["seg"], t), (0, None))
        tiers[(v["seg"], t)] = (n + 1, (s or Decimal(0)) + r if r is not None else s)
    return prof, summary, {(k[0], k[1], n, s) for k, (n, s) in tiers.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(order, max_size=25), segs=st.lists(st.sampled_from(SEGMENTS), min_size=6, max_size=6))
def test_rules_match_plain_python(spark, orders, segs):
    accounts = [(i + 1, s) for i, s in enumerate(segs)]
    # Rows of one order key landing at the same second are copies.
    seen, rows = {}, []
    for k, c, d, cents, sec in orders:
        row = seen.setdefault((k, sec), (k, c, d, cents, sec))
        rows.append(row)
    acc_df = spark.createDataFrame([(k, f"Account {k}", s, 1, Decimal("0.00"), None, None, None, T0)
                                    for k, s in accounts], ACCOUNTS)
    ord_df = spark.createDataFrame(
        [(k, c, "F", None if cents is None else Decimal(cents) / 100,
          None if d is None else DAY0 + dt.timedelta(days=d), None, None, None,
          T0 + dt.timedelta(seconds=sec), 1) for k, c, d, cents, sec in rows], ORDER_HEADERS)
    prof = customer_profile(acc_df, current_orders(ord_df), P.as_of).cache()
    want_prof, want_summary, want_tiers = brute(accounts, rows)
    got_prof = {r["c_custkey"]: dict(seg=r["c_mktsegment"], n=r["total_orders"], rev=r["total_revenue"],
                                     days=r["days_since_last_order"]) for r in prof.collect()}
    assert got_prof == want_prof
    assert {tuple(r) for r in segments.segment_churn_summary(prof, P).collect()} == want_summary
    assert {tuple(r) for r in segments.risk_tier_breakdown(prof, P).collect()} == want_tiers


# Report dates far apart (gaps over the churn window) and close together.
GAPPY = [dt.date(1996, 3, 4), dt.date(1997, 6, 2), dt.date(1997, 6, 9), dt.date(1998, 12, 7), dt.date(1998, 12, 14)]


def brute_history(accounts, rows, dates):
    latest = {}
    for k, c, d, cents, sec in rows:
        if k not in latest or sec > latest[k][4]:
            latest[k] = (k, c, d, cents, sec)
    known = {a for a, _ in accounts}
    cur = [o for o in latest.values() if o[1] in known and o[2] is not None]

    def churned_at(m):
        last = {}
        for _, c, d, _, _ in cur:
            day = DAY0 + dt.timedelta(days=d)
            if day <= m:
                last[c] = max(last.get(c, day), day)
        return {c for c, day in last.items() if (m - day).days > 300}
    flows, back = [], []
    for prev, m in zip(dates, dates[1:]):
        a, b = churned_at(prev), churned_at(m)
        flows.append((m, prev, len(b), len(b - a), len(a - b)))
        returned = a - b
        mine = [o for o in cur if o[1] in returned and prev < DAY0 + dt.timedelta(days=o[2]) <= m]
        priced = [Decimal(o[3]) / 100 for o in mine if o[3] is not None]
        back.append((m, prev, len(returned), len(mine), sum(priced) if priced else None))
    return flows, back


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(order, max_size=30))
# Customer 1 is churned on 1997-06-09, orders on 1997-08-23, and is churned
# again on 1998-12-07: it neither enters nor leaves churn between the two.
@example(orders=[(1, 1, 10, 10000, 0), (2, 1, 600, 20000, 0), (3, 2, 700, None, 1)])
def test_history_with_far_apart_report_dates(spark, orders):
    from lapsewatch.plans import history
    accounts = [(i, "BUILDING") for i in range(1, 7)]
    seen, rows = {}, []
    for k, c, d, cents, sec in orders:
        rows.append(seen.setdefault((k, sec), (k, c, d, cents, sec)))
    acc_df = spark.createDataFrame([(k, f"Account {k}", s, 1, Decimal("0.00"), None, None, None, T0)
                                    for k, s in accounts], ACCOUNTS)
    ord_df = spark.createDataFrame(
        [(k, c, "F", None if cents is None else Decimal(cents) / 100,
          None if d is None else DAY0 + dt.timedelta(days=d), None, None, None,
          T0 + dt.timedelta(seconds=sec), 1) for k, c, d, cents, sec in rows], ORDER_HEADERS)
    sched = history.Schedule(spark.createDataFrame([(d,) for d in GAPPY], "as_of date"))
    cur = current_orders(ord_df)
    want_flows, want_back = brute_history(accounts, rows, GAPPY)
    got_flows = [tuple(r) for r in history.weekly_churn_flows(cur, acc_df, sched).collect()]
    got_back = [tuple(r) for r in history.weekly_reactivation_series(cur, acc_df, sched).collect()]
    assert got_flows == want_flows
    assert got_back == want_back


# Made-up change feed: (change id, account, op, instant index, segment), instants over three days.
INSTANTS = [dt.datetime(1998, 1, 1, 9), dt.datetime(1998, 1, 1, 9), dt.datetime(1998, 1, 1, 17),
            dt.datetime(1998, 1, 2, 0), dt.datetime(1998, 1, 4, 12)]
change = st.tuples(st.integers(1, 14), st.integers(1, 5), st.sampled_from(["I", "U", "D"]),
                   st.integers(0, len(INSTANTS) - 1), st.sampled_from(["AUTOMOBILE", "HOUSEHOLD", None]))


def brute_changes(snapshot, feed):
    by_id = {}
    for cid, key, op, t, seg in feed:
        by_id.setdefault(cid, (cid, key, op, INSTANTS[t], seg))
    versions, final = [], {k: (seg, None, None) for k, seg in snapshot}
    for key in sorted({k for k, _ in snapshot} | {c[1] for c in by_id.values()}):
        events = [("S", None, None, dict(snapshot)[key])] if key in dict(snapshot) else []
        events += [(op, t, cid, seg) for cid, k, op, t, seg in sorted(by_id.values(), key=lambda c: (c[3], c[0]))
                   if k == key]
        n = 0
        for i, (op, t, cid, seg) in enumerate(events):
            nxt = events[i + 1][1] if i + 1 < len(events) else None
            if op != "D":
                n += 1
                versions.append((key, n, seg, t, nxt, cid))
            if op == "D":
                final.pop(key, None)
            elif op in ("I", "U"):
                final[key] = (seg, cid, t)
    return set(versions), {(k, *v) for k, v in final.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(change, max_size=20))
def test_change_feed_matches_plain_python(spark, feed):
    from lapsewatch.sources.changes import account_history_scd2, upsert_accounts
    from lapsewatch.sources.schemas import ACCOUNT_CHANGES
    snapshot = [(1, "BUILDING"), (2, "MACHINERY"), (3, None)]
    # Re-sent changes are exact copies of the first delivery.
    first = {}
    rows = [first.setdefault(c[0], c) for c in feed]
    acc = spark.createDataFrame([(k, "x", s, 1, Decimal("1.00"), None, None, None, T0) for k, s in snapshot], ACCOUNTS)
    ch = spark.createDataFrame([(cid, key, op, INSTANTS[t], None if op == "D" else "x",
                                 None if op == "D" else seg, None if op == "D" else 1,
                                 None if op == "D" else Decimal("1.00"))
                                for cid, key, op, t, seg in rows], ACCOUNT_CHANGES)
    want_versions, want_final = brute_changes(snapshot, [(c, k, o, t, None if o == "D" else s)
                                                         for c, k, o, t, s in rows])
    got_versions = {(r["c_custkey"], r["version"], r["c_mktsegment"], r["valid_from"], r["valid_to"], r["change_id"])
                    for r in account_history_scd2(acc, ch).collect()}
    got_final = {(r["c_custkey"], r["c_mktsegment"], r["last_change_id"], r["last_changed_at"])
                 for r in upsert_accounts(acc, ch).collect()}
    assert got_versions == want_versions
    assert got_final == want_final
