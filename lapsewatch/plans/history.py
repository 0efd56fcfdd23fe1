"""Churn as it stood on every date of a report schedule, in one job.

A customer's state changes only on its order days.  After order day ``d``
(and before its next order day) the customer has a fixed order count and
revenue, and its silence at a report date ``m`` is ``m - d``.  So each
(customer, order day) row *governs* the report dates from ``d`` up to the
next order day, and within that span the customer is churned from
``d + churn_days + 1`` on, with its risk tier changing only at fixed
silence breakpoints.

The job therefore never pairs customers with report dates:

1. orders are reduced to one row per customer and order day (map-side
   partial aggregation absorbs very active customers);
2. a window per customer (bounded by the number of distinct order days)
   adds running revenue and the next order day;
3. every boundary date is mapped to its *schedule position* (the number of
   report dates before it) through a calendar lookup derived from the
   schedule, whose size is checked before it is broadcast;
4. each churn interval becomes a +1 event at its first position and a -1
   event after its last, aggregated per segment, tier and position into a
   table of at most segments x tiers x report dates rows;
5. running sums over positions give every report date's figures.

Means use sums: the summed silence at report date ``m`` is
``n * m - sum(d)``, so the mean stays exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import mean, percent
from lapsewatch.functions.text import normalize_segment
from lapsewatch.functions.tiers import HIGH, LOW, MEDIUM
from lapsewatch.operators.alerts import segment_anomalies
from lapsewatch.params import ChurnParams
from lapsewatch.sources.locations import ensure_checkpoint_dir

MONEY = "decimal(38,2)"
# Largest calendar (in days) broadcast to the position lookup.
MAX_BROADCAST_CALENDAR_DAYS = 200_000
_EPOCH = dt.date(1970, 1, 1)


class Schedule:
    """Distinct report dates in order, with their positions 0..n-1."""

    def __init__(self, dates: DataFrame):
        spark = dates.sparkSession
        ensure_checkpoint_dir(spark)
        distinct = dates.select(F.col("as_of").cast("date").alias("as_of")).filter(F.col("as_of").isNotNull()).distinct()
        # The schedule holds one row per report date; numbering it in one
        # partition touches only those rows.
        self.dates = distinct.withColumn("pos", F.row_number().over(Window.orderBy("as_of")) - 1).checkpoint()
        stats = self.dates.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"),
                               F.count(F.lit(1)).alias("n")).first()
        self.first, self.last, self.size = stats["lo"], stats["hi"], int(stats["n"])
        self.spark = spark
        self._calendar = None

    def calendar(self) -> DataFrame:
        """One row per day from the first to the last report date: the
        position of the first report date on or after that day."""
        if self._calendar is None:
            prev = F.lag("as_of").over(Window.orderBy("as_of"))
            spans = self.dates.withColumn("_from", F.coalesce(F.date_add(prev, 1), F.col("as_of")))
            cal = spans.select(F.explode(F.sequence("_from", "as_of")).alias("day"), "pos")
            days = (self.last - self.first).days + 1 if self.size else 0
            self._calendar = F.broadcast(cal) if days <= MAX_BROADCAST_CALENDAR_DAYS else cal
        return self._calendar

    def position(self, df: DataFrame, date_col: str, out: str) -> DataFrame:
        """Add ``out``: the number of report dates strictly before ``date_col``.

        Dates after the last report date get ``size``; null dates get ``size``.
        """
        if self.size == 0:
            return df.withColumn(out, F.lit(0))
        cal = self.calendar().select(F.col("day").alias(f"_{out}_day"), F.col("pos").alias(f"_{out}_pos"))
        joined = df.join(cal, F.col(date_col) == F.col(f"_{out}_day"), "left")
        d = F.col(date_col)
        value = (F.when(d.isNull() | (d > F.lit(self.last)), F.lit(self.size))
                  .when(d < F.lit(self.first), F.lit(0))
                  .otherwise(F.col(f"_{out}_pos")))
        return joined.withColumn(out, value.cast("int")).drop(f"_{out}_day", f"_{out}_pos")


def customer_days(orders: DataFrame, accounts: DataFrame, key: str = "c_mktsegment",
                  day_keys=None) -> DataFrame:
    """One row per known customer and order day with running totals.

    Columns: c_custkey, the grouping column ``key`` (the normalised segment,
    or any other account column), day, next_day, cum_orders, cum_rev (exact
    sum of non-null prices so far, null when none), day_num (epoch day of
    ``day``).  With ``day_keys`` (a function of the (c_custkey, o_orderdate)
    rows returning them with a ``key`` column) the group may differ per
    order day, for instance the segment in force when the order was placed.
    """
    daily = (orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
             .groupBy("o_custkey", "o_orderdate")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("o_totalprice").alias("rev"),
                  F.count("o_totalprice").alias("nrev")))
    if day_keys is None:
        group = normalize_segment("c_mktsegment") if key == "c_mktsegment" else F.col(key)
        acc = accounts.select(F.col("c_custkey"), group.alias(key))
        rows = daily.join(acc, daily["o_custkey"] == acc["c_custkey"]).drop("o_custkey")
    else:
        known = accounts.select("c_custkey")
        rows = daily.withColumnRenamed("o_custkey", "c_custkey").join(known, "c_custkey")
        keys = day_keys(rows.select("c_custkey", "o_orderdate"))
        rows = rows.join(keys.select("c_custkey", "o_orderdate", key), ["c_custkey", "o_orderdate"])
    w = Window.partitionBy("c_custkey").orderBy("o_orderdate")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum_nrev = F.sum("nrev").over(run)
    return rows.select(
        "c_custkey", key,
        F.col("o_orderdate").alias("day"),
        F.lead("o_orderdate").over(w).alias("next_day"),
        F.sum("n").over(run).alias("cum_orders"),
        F.when(cum_nrev > 0, F.coalesce(F.sum("rev").over(run), F.lit(0))).cast(MONEY).alias("cum_rev"),
        F.datediff(F.col("o_orderdate"), F.lit(_EPOCH)).cast("bigint").alias("day_num"),
        F.col("n").alias("day_orders"),
        F.when(F.col("nrev") > 0, F.col("rev")).cast(MONEY).alias("day_rev"),
    )


def _tier_pieces(params: ChurnParams):
    """Silence ranges [lo, hi) of the churned state with a constant tier.

    The tier rule only changes at ``medium_days`` and ``high_days + 1``.
    """
    start = params.churn_days + 1
    cuts = sorted({start} | {b for b in (params.medium_days, params.high_days + 1) if b > start})
    pieces = []
    for i, lo in enumerate(cuts):
        hi = cuts[i + 1] if i + 1 < len(cuts) else None
        pieces.append((lo, hi))
    return pieces


def _tier_at(days: int, rev, params: ChurnParams):
    high = days > params.high_days
    medium = params.medium_days <= days <= params.high_days
    return (F.when(F.lit(high) & (rev > F.lit(params.high_revenue)), F.lit(HIGH))
             .when(F.lit(medium) & (rev > F.lit(params.medium_revenue)), F.lit(MEDIUM))
             .otherwise(F.lit(LOW)))


def churn_spans(orders: DataFrame, accounts: DataFrame, schedule: Schedule, params: ChurnParams,
                key: str = "c_mktsegment", day_keys=None) -> DataFrame:
    """Per customer and order day: the schedule positions it governs and the
    positions where it is churned, split by tier.

    Columns: c_custkey, ``key``, cum_rev, day_num, gov_lo, gov_hi,
    churn_lo and one ``p{i}_lo`` / ``p{i}_hi`` pair per tier piece.
    """
    days = customer_days(orders, accounts, key, day_keys)
    days = days.withColumn("_churn_from", F.date_add("day", params.churn_days + 1))
    days = schedule.position(days, "day", "gov_lo")
    days = schedule.position(days, "next_day", "gov_hi")
    days = schedule.position(days, "_churn_from", "churn_lo")
    pieces = _tier_pieces(params)
    for i, (lo, hi) in enumerate(pieces):
        if hi is not None:
            days = days.withColumn(f"_p{i}_to", F.date_add("day", hi))
            days = schedule.position(days, f"_p{i}_to", f"_p{i}_pos")
    out = days
    for i, (lo, hi) in enumerate(pieces):
        start = F.col("churn_lo") if i == 0 else F.col(f"_p{i - 1}_pos")
        end = F.col("gov_hi") if hi is None else F.least(F.col(f"_p{i}_pos"), F.col("gov_hi"))
        out = out.withColumn(f"p{i}_lo", F.greatest(start, F.col("churn_lo"))).withColumn(f"p{i}_hi", end)
    return out


def _tier_events(spans: DataFrame, params: ChurnParams, key: str = "c_mktsegment") -> DataFrame:
    """+/- events per (group, tier, position)."""
    pieces = _tier_pieces(params)
    structs = []
    for i, (lo, _) in enumerate(pieces):
        tier = _tier_at(lo, F.col("cum_rev"), params)
        lo_c, hi_c = F.col(f"p{i}_lo"), F.col(f"p{i}_hi")
        structs.append(F.when(lo_c < hi_c, F.struct(tier.alias("tier"), lo_c.alias("lo"), hi_c.alias("hi"))))
    pieces_col = F.explode(F.array_compact(F.array(*structs))).alias("p")
    valued = F.col("cum_rev").isNotNull().cast("long")
    rev = F.coalesce(F.col("cum_rev"), F.lit(0).cast(MONEY))
    # Each churn piece gives a +1 event at its first position and a -1 event
    # at the position after its last one (none when it runs to the end).
    def event(sign, pos):
        return F.struct(pos.alias("pos"), F.lit(sign).cast("long").alias("dn"), (rev * sign).alias("drev"),
                        (valued * sign).alias("dval"), (F.col("day_num") * sign).alias("dday"))
    exploded = spans.select(key, "cum_rev", "day_num", pieces_col)
    events = exploded.select(
        key, F.col("p.tier").alias("churn_risk_tier"),
        F.explode(F.array(event(1, F.col("p.lo")), event(-1, F.col("p.hi")))).alias("e"))
    return events.groupBy(key, "churn_risk_tier", F.col("e.pos").alias("pos")).agg(
        F.sum("e.dn").alias("dn"), F.sum("e.drev").cast(MONEY).alias("drev"),
        F.sum("e.dval").alias("dval"), F.sum("e.dday").alias("dday"))


def _running(events: DataFrame, keys, schedule: Schedule) -> DataFrame:
    """Running sums of events over positions, expanded to every position
    until the key's next event, restricted to positions of the schedule."""
    w = Window.partitionBy(*keys).orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = events.select(
        *keys, "pos",
        F.coalesce(F.lead("pos").over(w), F.lit(schedule.size)).alias("_until"),
        F.sum("dn").over(run).alias("n"), F.sum("drev").over(run).cast(MONEY).alias("rev"),
        F.sum("dval").over(run).alias("valued"), F.sum("dday").over(run).alias("day_sum"))
    state = state.filter((F.col("n") > 0) & (F.col("pos") < schedule.size))
    expanded = state.withColumn("pos", F.explode(F.sequence(F.col("pos"), F.col("_until") - 1))).drop("_until")
    dates = F.broadcast(schedule.dates) if schedule.size <= MAX_BROADCAST_CALENDAR_DAYS else schedule.dates
    return expanded.join(dates, "pos")


def tier_state(orders: DataFrame, accounts: DataFrame, schedule: Schedule,
               params: ChurnParams = ChurnParams(), key: str = "c_mktsegment", day_keys=None) -> DataFrame:
    """Per report date, segment and tier: churned customers ``n``, summed
    revenue ``rev``, customers with a revenue ``valued`` and summed last
    order day ``day_sum``.  Small: at most segments x tiers x report dates."""
    spans = churn_spans(orders, accounts, schedule, params, key, day_keys)
    return _running(_tier_events(spans, params, key), [key, "churn_risk_tier"], schedule)


def tiers_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "as_of", "c_mktsegment", "churn_risk_tier", F.col("n").cast("bigint").alias("customers"),
        F.when(F.col("valued") > 0, F.col("rev")).cast(MONEY).alias("revenue_at_risk"))


def weekly_tier_series(orders: DataFrame, accounts: DataFrame, schedule: Schedule,
                       params: ChurnParams = ChurnParams()) -> DataFrame:
    """The risk tier breakdown at every report date of the schedule, over the
    orders dated on or before that date."""
    return tiers_from_state(tier_state(orders, accounts, schedule, params))


def series_from_state(state: DataFrame, key: str = "c_mktsegment") -> DataFrame:
    """The churn summary per report date and ``key`` from the tier state."""
    sums = state.groupBy("as_of", key).agg(
        F.sum("n").alias("churned_customers"), F.sum("rev").cast(MONEY).alias("_rev"),
        F.sum("valued").alias("_valued"), F.sum("day_sum").alias("_day_sum"))
    as_of_num = F.datediff(F.col("as_of"), F.lit(_EPOCH)).cast("decimal(38,0)")
    silence = F.col("churned_customers").cast("decimal(38,0)") * as_of_num - F.col("_day_sum").cast("decimal(38,0)")
    rev = F.when(F.col("_valued") > 0, F.col("_rev")).cast(MONEY)
    base = sums.select("as_of", key, F.col("churned_customers").cast("bigint"),
                       rev.alias("revenue_at_risk"), "_valued", silence.alias("_days"))
    total = F.sum("revenue_at_risk").over(Window.partitionBy("as_of"))
    return base.select(
        "as_of", key, "churned_customers", "revenue_at_risk",
        mean("revenue_at_risk", "_valued", 2, out=MONEY).alias("avg_customer_value"),
        mean("_days", "churned_customers", 0, value_scale=0, out="bigint").alias("avg_days_silent"),
        percent("revenue_at_risk", total).alias("pct_of_total_risk"))


def weekly_churn_series(orders: DataFrame, accounts: DataFrame, schedule: Schedule,
                        params: ChurnParams = ChurnParams(), key: str = "c_mktsegment", day_keys=None) -> DataFrame:
    """The churn summary at every report date of the schedule, per segment
    (or per another account column ``key``, such as ``c_nationkey``, or per
    a group given for each order day by ``day_keys``)."""
    return series_from_state(tier_state(orders, accounts, schedule, params, key, day_keys), key)


def weekly_alert_history(series: DataFrame, dates: DataFrame, params: ChurnParams = ChurnParams()) -> DataFrame:
    """The segment alerts each report date in ``dates`` raises, numbered per date.

    A date without an alert has one all-clear row, also where no account is
    churned and the series has no row.

    The series (one row per report date and segment) is saved once, as the
    alert rules and the all-clear rows both read it.
    """
    ensure_checkpoint_dir(series.sparkSession)
    alerts = segment_anomalies(series.checkpoint(), params, partition_by=["as_of"], groups=dates.select("as_of"))
    return alerts.select("as_of", "alert_no", "c_mktsegment", "rule", "observed", "threshold", "message")


def weekly_churn_flows(orders: DataFrame, accounts: DataFrame, schedule: Schedule,
                       params: ChurnParams = ChurnParams()) -> DataFrame:
    """Customers entering and leaving churn between consecutive report dates.

    A customer becomes churned at the first position of a churn interval,
    unless it was already churned at the position before under its previous
    order day (possible only when report dates are far apart).  Returned
    customers follow from the counts: ``C(prev) + newly - C(now)``.
    """
    spans = churn_spans(orders, accounts, schedule, params)
    w = Window.partitionBy("c_custkey").orderBy("day_num")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Churned at the last report date governed by the previous row that
    # governs any report date at all.
    governs = F.col("gov_lo") < F.col("gov_hi")
    prev_churned = F.last(F.when(governs, F.col("churn_lo") < F.col("gov_hi")), ignorenulls=True).over(before)
    continued = (F.col("churn_lo") == F.col("gov_lo")) & F.coalesce(prev_churned, F.lit(False))
    live = F.col("churn_lo") < F.col("gov_hi")
    starts = spans.select("churn_lo", "gov_hi", F.when(live & ~continued, 1).alias("_new"), live.alias("_live"))
    ev = starts.filter("_live")
    events = ev.select(F.explode(F.array(
        F.struct(F.col("churn_lo").alias("pos"), F.lit(1).cast("long").alias("dn"),
                 F.coalesce(F.col("_new"), F.lit(0)).cast("long").alias("newly")),
        F.struct(F.col("gov_hi").alias("pos"), F.lit(-1).cast("long").alias("dn"),
                 F.lit(0).cast("long").alias("newly")))).alias("e")).select("e.*")
    events = events.groupBy("pos").agg(F.sum("dn").alias("dn"), F.sum("newly").alias("newly"))
    grid = schedule.dates.join(events, "pos", "left").fillna(0, ["dn", "newly"])
    w2 = Window.orderBy("pos")
    counts = grid.select(
        "pos", "as_of", "newly",
        F.sum("dn").over(w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("churned"))
    out = counts.select(
        "as_of", F.lag("as_of").over(w2).alias("prev_as_of"),
        F.col("churned").cast("bigint").alias("churned_customers"),
        F.col("newly").cast("bigint").alias("newly_churned"),
        (F.lag("churned").over(w2) + F.col("newly") - F.col("churned")).cast("bigint").alias("returned"))
    return out.filter(F.col("prev_as_of").isNotNull()).orderBy("as_of")


def segment_churn_at(orders: DataFrame, accounts: DataFrame, dates, params: ChurnParams = ChurnParams()) -> DataFrame:
    """The segment churn summary at a few given dates (one pass over orders)."""
    spark = orders.sparkSession
    sched = Schedule(spark.createDataFrame([(d,) for d in dates], "as_of date"))
    return weekly_churn_series(orders, accounts, sched, params)


def snapshot_diff(orders: DataFrame, accounts: DataFrame, date_a, date_b,
                  params: ChurnParams = ChurnParams()) -> DataFrame:
    """How segment churn moved between two report dates."""
    series = segment_churn_at(orders, accounts, [date_a, date_b], params)
    a = series.filter(F.col("as_of") == F.lit(date_a)).select(
        F.col("c_mktsegment").alias("_sa"), F.col("churned_customers").alias("churned_a"),
        F.col("revenue_at_risk").alias("revenue_a"))
    b = series.filter(F.col("as_of") == F.lit(date_b)).select(
        F.col("c_mktsegment").alias("_sb"), F.col("churned_customers").alias("churned_b"),
        F.col("revenue_at_risk").alias("revenue_b"))
    j = a.join(b, a["_sa"].eqNullSafe(b["_sb"]), "full")
    zero = F.lit(0).cast(MONEY)
    return j.select(
        F.coalesce("_sa", "_sb").alias("c_mktsegment"), "churned_a", "churned_b", "revenue_a", "revenue_b",
        (F.coalesce("churned_b", F.lit(0)) - F.coalesce("churned_a", F.lit(0))).cast("bigint").alias("delta_customers"),
        (F.coalesce("revenue_b", zero) - F.coalesce("revenue_a", zero)).cast(MONEY).alias("delta_revenue"))


def segment_churn_trend(series: DataFrame) -> DataFrame:
    """Week-over-week change of each segment's churn.

    For every report date and segment of the weekly series: the previous
    distinct report date, and the change in churned customers and revenue at
    risk since then (a segment absent the week before counts from zero).
    The series has one row per report date and segment, so the windows run
    over a small table; it is saved once because three branches read it.
    """
    ensure_checkpoint_dir(series.sparkSession)
    series = series.checkpoint()
    dates = series.select("as_of").distinct()
    prev = dates.withColumn("prev_as_of", F.lag("as_of").over(Window.orderBy("as_of")))
    cur = series.join(prev, "as_of")
    before = series.select(F.col("as_of").alias("prev_as_of"), F.col("c_mktsegment").alias("_seg"),
                           F.col("churned_customers").alias("_prev_n"), F.col("revenue_at_risk").alias("_prev_rev"))
    j = cur.join(before, (cur["prev_as_of"] == before["prev_as_of"]) & cur["c_mktsegment"].eqNullSafe(before["_seg"]),
                 "left").drop(before["prev_as_of"])
    zero = F.lit(0).cast(MONEY)
    return j.select(
        "as_of", "c_mktsegment", "churned_customers", "revenue_at_risk", cur["prev_as_of"],
        (F.col("churned_customers") - F.coalesce(F.col("_prev_n"), F.lit(0))).cast("bigint").alias("delta_customers"),
        (F.coalesce(F.col("revenue_at_risk"), zero) - F.coalesce(F.col("_prev_rev"), zero)).cast(MONEY)
        .alias("delta_revenue"))


def weekly_reactivation_series(orders: DataFrame, accounts: DataFrame, schedule: Schedule,
                               params: ChurnParams = ChurnParams()) -> DataFrame:
    """Customers returning from churn between consecutive report dates.

    A customer returns at a report date when it was churned at the previous
    one and is not churned now, so it must have ordered in between.  Its orders
    are therefore summed per schedule position first: one row per customer and
    report date with new orders, however many those are.  The row before tells
    whether the customer was churned at the previous report date, and the row's
    own last order day whether it is churned now (only possible when report
    dates are far apart).
    """
    dated = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    placed = (schedule.position(dated, "o_orderdate", "pos").filter(F.col("pos") < schedule.size)
              .groupBy("o_custkey", "pos")
              .agg(F.count(F.lit(1)).alias("_orders"), F.sum("o_totalprice").alias("_rev"), F.max("o_orderdate").alias("_last_day")))
    placed = schedule.position(placed.withColumn("_churn_from", F.date_add("_last_day", params.churn_days + 1)), "_churn_from", "churn_lo")
    before = F.lag("churn_lo").over(Window.partitionBy("o_custkey").orderBy("pos"))
    returned = (placed.withColumn("_before", before).filter((F.col("_before") < F.col("pos")) & (F.col("churn_lo") > F.col("pos")))
                .join(accounts.select(F.col("c_custkey").alias("o_custkey")), "o_custkey", "left_semi"))
    per_pos = returned.groupBy("pos").agg(
        F.count(F.lit(1)).alias("returned_customers"),
        F.sum("_orders").alias("orders_back"),
        F.sum("_rev").cast(MONEY).alias("revenue_back"))
    dates = schedule.dates.select("pos", "as_of")
    prev = schedule.dates.select((F.col("pos") + 1).alias("pos"), F.col("as_of").alias("prev_as_of"))
    grid = dates.join(prev, "pos").join(per_pos, "pos", "left")
    return grid.select(
        "as_of", "prev_as_of",
        F.coalesce(F.col("returned_customers"), F.lit(0)).cast("bigint").alias("returned_customers"),
        F.coalesce(F.col("orders_back"), F.lit(0)).cast("bigint").alias("orders_back"),
        F.col("revenue_back")).orderBy("as_of")
