"""Runnable jobs: each reads the input tables under a base path and returns
the result of one analysis as a DataFrame.

``base`` is a folder (any Hadoop-compatible URI) holding ``accounts.parquet``,
``order_headers.parquet``, ``account_changes.parquet``, ``segment_ref.parquet``
and ``report_schedule.parquet``.  Keyword arguments override the default
report parameters.  Jobs that save tables write under ``out`` when given,
else under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import alerts as alerts_op
from lapsewatch.operators import display as display_op
from lapsewatch.operators import profile as profile_op
from lapsewatch.operators import segments as seg_op
from lapsewatch.operators import summary as summary_op
from lapsewatch.params import DEFAULT_AS_OF, DEFAULT_LAPSED_BEFORE, ChurnParams
from lapsewatch.sources import accounts as accounts_src
from lapsewatch.sources import orders as orders_src
from lapsewatch.sources.locations import new_job_dir
from lapsewatch.sources.tables import Tables


def _params(as_of=DEFAULT_AS_OF, **kw) -> ChurnParams:
    return ChurnParams(as_of=as_of, **kw)


def _orders(t: Tables, *extra: str) -> DataFrame:
    """Current orders carrying the profile columns (and ``extra``) only."""
    return orders_src.current_orders(t.order_headers, columns=orders_src.PROFILE_COLUMNS + extra)


def profile_frame(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, extra=()) -> DataFrame:
    t = Tables(spark, base)
    return profile_op.customer_profile(t.accounts, _orders(t), as_of, extra)


# -- loading ---------------------------------------------------------------

def load_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check and standardise the account master; save clean and quarantined rows."""
    out = out or new_job_dir(spark, "load_accounts")
    t = Tables(spark, base)
    return accounts_src.load_accounts(t.accounts, t.segment_ref, f"{out}/accounts")


def load_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Deduplicate raw orders to current versions; save clean and quarantined rows."""
    out = out or new_job_dir(spark, "load_orders")
    t = Tables(spark, base)
    return orders_src.load_orders(t.order_headers, t.accounts, f"{out}/orders")


# -- the churn report --------------------------------------------------------

def customer_profile(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recency, order count and lifetime revenue per account."""
    return profile_frame(spark, base, as_of)


def lapsed_customers(spark: SparkSession, base: str, lapsed_before=DEFAULT_LAPSED_BEFORE, k: int = 20) -> DataFrame:
    """Most valuable accounts without an order since a cutoff."""
    return seg_op.lapsed_customers(profile_frame(spark, base), lapsed_before, k)


def silent_customers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300, k: int = 20) -> DataFrame:
    """Most valuable churned accounts."""
    return seg_op.silent_customers(profile_frame(spark, base, as_of), _params(as_of, churn_days=churn_days), k)


def segment_churn_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Churned accounts and revenue at risk per market segment."""
    return seg_op.segment_churn_summary(profile_frame(spark, base, as_of), _params(as_of, churn_days=churn_days))


def risk_tier_breakdown(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned accounts and revenue at risk per segment and risk tier."""
    return seg_op.risk_tier_breakdown(profile_frame(spark, base, as_of), _params(as_of))


def segment_anomalies(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, **thresholds) -> DataFrame:
    """Threshold alerts over the segment churn summary."""
    p = _params(as_of, **thresholds)
    return alerts_op.segment_anomalies(seg_op.segment_churn_summary(profile_frame(spark, base, as_of), p), p)


def segment_display(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The segment churn summary rendered as report text."""
    return display_op.segment_display(segment_churn_summary(spark, base, as_of))


def tier_display(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The risk tier breakdown rendered as report text."""
    return display_op.tier_display(risk_tier_breakdown(spark, base, as_of))


def _report_tables(spark: SparkSession, base: str, params: ChurnParams):
    """Summary, tier breakdown and alerts of one report, all derived from one
    small table of (segment, tier) cells, so the orders are read once."""
    from lapsewatch.plans import report
    t = Tables(spark, base)
    tables = report.report_tables(t.accounts, t.order_headers, params)
    return tables["segment_churn_summary"], tables["risk_tier_breakdown"], tables["segment_anomalies"]


def executive_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline facts of the report in one row."""
    summary, breakdown, alerts = _report_tables(spark, base, _params(as_of))
    return summary_op.executive_summary(summary, breakdown, alerts)


def tier_distribution(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each tier's share of churned accounts and revenue at risk."""
    return seg_op.tier_distribution(risk_tier_breakdown(spark, base, as_of))


def alert_digest(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All alert messages of a run joined into one text block."""
    return alerts_op.alert_digest(segment_anomalies(spark, base, as_of))


def churned_customer_tiers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Every churned account with its risk tier."""
    return seg_op.churned_customer_tiers(profile_frame(spark, base, as_of), _params(as_of, churn_days=churn_days))


def segment_tier_matrix(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tier breakdown pivoted to one row per segment."""
    return seg_op.segment_tier_matrix(risk_tier_breakdown(spark, base, as_of))


def churn_by_nation(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """The churn summary per nation."""
    prof = profile_frame(spark, base, as_of, extra=("c_nationkey",))
    return seg_op.churn_by_nation(prof, _params(as_of, churn_days=churn_days))


def churn_rollup(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment and tier cells with subtotals and a grand total."""
    return seg_op.churn_rollup(profile_frame(spark, base, as_of), _params(as_of))


def top_churned_per_segment(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Most valuable churned accounts within each segment."""
    return seg_op.top_churned_per_segment(profile_frame(spark, base, as_of), _params(as_of), k)


def churn_rate_by_segment(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Churned over ever-ordering accounts per segment."""
    return seg_op.churn_rate_by_segment(profile_frame(spark, base, as_of), _params(as_of, churn_days=churn_days))


def churn_threshold_sweep(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF,
                          thresholds=seg_op.DEFAULT_SWEEP) -> DataFrame:
    """Churn counts and revenue at risk for a list of silence thresholds."""
    return seg_op.churn_threshold_sweep(profile_frame(spark, base, as_of), thresholds)


def revenue_at_risk_by_status(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned accounts' revenue split by order status."""
    t = Tables(spark, base)
    orders = _orders(t, "o_orderstatus")
    prof = profile_op.customer_profile(t.accounts, orders, as_of)
    return seg_op.revenue_at_risk_by_status(prof, orders, _params(as_of))


# -- history over the report schedule ---------------------------------------

def _history_inputs(spark: SparkSession, base: str):
    from lapsewatch.plans.history import Schedule
    t = Tables(spark, base)
    orders = _orders(t)
    return orders, t.accounts, Schedule(t.report_schedule)


def weekly_churn_series(spark: SparkSession, base: str) -> DataFrame:
    """The segment churn summary on every scheduled report date."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_churn_series(orders, accounts, sched)


def weekly_tier_series(spark: SparkSession, base: str) -> DataFrame:
    """The risk tier breakdown on every scheduled report date."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_tier_series(orders, accounts, sched)


def weekly_alert_history(spark: SparkSession, base: str) -> DataFrame:
    """The alerts every scheduled report date raises."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_alert_history(history.weekly_churn_series(orders, accounts, sched), sched.dates)


def weekly_churn_flows(spark: SparkSession, base: str) -> DataFrame:
    """Accounts entering and leaving churn between consecutive report dates."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_churn_flows(orders, accounts, sched)


def snapshot_diff(spark: SparkSession, base: str, date_a="1998-12-28", date_b="1999-01-04") -> DataFrame:
    """Segment churn at two report dates side by side."""
    from lapsewatch.params import as_date
    from lapsewatch.plans import history
    t = Tables(spark, base)
    return history.snapshot_diff(_orders(t),
                                 t.accounts,
                                 as_date(date_a), as_date(date_b))


# -- change feed -------------------------------------------------------------

def upsert_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into the account table (seeded from the snapshot)
    and return the table.  Rows carry the stamp of the change that set them,
    so applying the feed again changes nothing."""
    from lapsewatch.streaming.accounts import AccountTable
    t = Tables(spark, base)
    table = AccountTable(spark, out or new_job_dir(spark, "accounts_upsert"))
    table.initialise(t.accounts)
    table.merge(t.account_changes)
    return table.current()


def account_history_scd2(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every version of each account with its validity interval, saved as a table."""
    from lapsewatch.sources import changes
    t = Tables(spark, base)
    out = out or new_job_dir(spark, "account_history")
    hist = changes.account_history_scd2(t.accounts, t.account_changes)
    hist.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def account_change_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per account in the change feed: what happened and where it ended."""
    from lapsewatch.sources import changes
    t = Tables(spark, base)
    return changes.account_change_audit(t.accounts, t.account_changes)


def churn_by_segment_at_last_order(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The segment churn summary by each account's segment when it last ordered."""
    from lapsewatch.operators.history_segments import churn_by_segment_at_last_order as run
    from lapsewatch.sources import changes
    t = Tables(spark, base)
    prof = profile_op.customer_profile(t.accounts, _orders(t), as_of)
    hist = changes.account_history_scd2(t.accounts, t.account_changes)
    return run(prof, hist, _params(as_of))


# -- late data ----------------------------------------------------------------

DEFAULT_KNOWN_AT = "1999-01-04 08:00:00"


def point_in_time_profile(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """The customer profile from only the order rows landed by ``known_at``."""
    from lapsewatch.params import as_timestamp
    t = Tables(spark, base)
    rows = orders_src.known_at(t.order_headers, as_timestamp(known_at))
    return profile_op.customer_profile(t.accounts, orders_src.current_orders(rows, columns=orders_src.PROFILE_COLUMNS), as_of)


def late_data_restatement(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, known_at=DEFAULT_KNOWN_AT) -> DataFrame:
    """How the segment summary changes once late and corrected rows are in."""
    from lapsewatch.operators.history_segments import restatement
    p = _params(as_of)
    known = seg_op.churn_summary(profile_op.churned(point_in_time_profile(spark, base, as_of, known_at), p),
                                 "c_mktsegment")
    final = seg_op.churn_summary(profile_op.churned(profile_frame(spark, base, as_of), p), "c_mktsegment")
    return restatement(known, final)


# -- data quality ---------------------------------------------------------------

def segment_conformance(spark: SparkSession, base: str) -> DataFrame:
    """Raw segment spellings mapped to reference codes."""
    from lapsewatch.operators import quality
    t = Tables(spark, base)
    return quality.segment_conformance(t.accounts, t.segment_ref)


def data_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Failed checks per input table."""
    from lapsewatch.operators import quality
    t = Tables(spark, base)
    return quality.data_quality_report(t.accounts, t.order_headers, t.account_changes, t.segment_ref)


def duplicate_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders delivered more than once."""
    from lapsewatch.operators import quality
    return quality.duplicate_orders(Tables(spark, base).order_headers)


def late_order_report(spark: SparkSession, base: str) -> DataFrame:
    """Late rows per load batch."""
    from lapsewatch.operators import quality
    return quality.late_order_report(Tables(spark, base).order_headers)


def orphan_orders(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Orders naming missing accounts, quarantined and grouped by the key."""
    from lapsewatch.operators import quality
    t = Tables(spark, base)
    out = out or new_job_dir(spark, "orphan_orders")
    orphans = quality.orphan_order_rows(orders_src.current_orders(t.order_headers), t.accounts)
    orphans.write.mode("overwrite").parquet(f"{out}/orders_orphaned")
    return quality.orphan_orders(spark.read.parquet(f"{out}/orders_orphaned"), t.account_changes)


# -- activity -------------------------------------------------------------------

def _current(spark: SparkSession, base: str) -> DataFrame:
    return orders_src.current_orders(Tables(spark, base).order_headers, columns=orders_src.PROFILE_COLUMNS)


def daily_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Orders, buyers and revenue per order day."""
    from lapsewatch.operators import activity
    return activity.daily_active_customers(_current(spark, base))


def monthly_active_customers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct buyers per calendar month."""
    from lapsewatch.operators import activity
    return activity.monthly_active_customers(_current(spark, base))


def monthly_segment_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per segment and month with a running total."""
    from lapsewatch.operators import activity
    t = Tables(spark, base)
    return activity.monthly_segment_revenue(_orders(t), t.accounts)


def monthly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Retention by first-order month."""
    from lapsewatch.operators import activity
    t = Tables(spark, base)
    return activity.monthly_cohort_retention(_orders(t), t.accounts)


def order_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    """Usual and longest gap between order days per repeat buyer."""
    from lapsewatch.operators import activity
    return activity.order_gap_stats(_current(spark, base))


# -- life cycle -------------------------------------------------------------------

def reactivated_customers(spark: SparkSession, base: str, date_a="1998-06-29", date_b="1998-12-28") -> DataFrame:
    """Churned accounts that came back between two dates."""
    from lapsewatch.operators import lifecycle
    t = Tables(spark, base)
    return lifecycle.reactivated_customers(_orders(t), t.accounts, date_a, date_b)


def tier_transitions(spark: SparkSession, base: str, date_a="1998-06-29", date_b="1998-12-28") -> DataFrame:
    """Moves between risk states from one date to another."""
    from lapsewatch.operators import lifecycle
    t = Tables(spark, base)
    return lifecycle.tier_transitions(_orders(t), t.accounts, date_a, date_b)


def survival_curve(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Kaplan-Meier buying lifetime per segment."""
    from lapsewatch.operators import lifecycle
    t = Tables(spark, base)
    return lifecycle.survival_curve(_orders(t), t.accounts,
                                    _params(as_of, churn_days=churn_days))


def revenue_concentration(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of revenue at risk held by the top tenth of churned accounts."""
    from lapsewatch.operators import concentration
    return concentration.revenue_concentration(profile_frame(spark, base, as_of), _params(as_of))


# -- saved runs -------------------------------------------------------------------

def report_snapshot(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, run_id: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Save one run's four report tables under its run label; rows read back per table."""
    import datetime as dt

    from lapsewatch.functions.dates import run_label
    from lapsewatch.plans import report
    p = _params(as_of)
    run_id = run_id or run_label(dt.datetime.combine(p.as_of, dt.time(8, 0)))
    t = Tables(spark, base)
    return report.report_snapshot(t.accounts, t.order_headers, p, run_id, out or new_job_dir(spark, "reports"))


def weekly_churn_report(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, started_at=None,
                        out: str | None = None) -> DataFrame:
    """The scheduled run: check inputs, build and save the report, return its summary row."""
    import datetime as dt

    from lapsewatch.params import as_timestamp
    from lapsewatch.plans import report
    p = _params(as_of)
    started = as_timestamp(started_at) if started_at else dt.datetime.combine(p.as_of, dt.time(8, 0))
    t = Tables(spark, base)
    accounts, headers = t.accounts, t.order_headers
    return report.weekly_churn_report(accounts, headers, p, started, out or new_job_dir(spark, "reports"))


def restartable_schedule_backfill(spark: SparkSession, base: str, out: str | None = None,
                                  chunk_size: int = 64) -> DataFrame:
    """Save the report of every scheduled run, resuming after completed runs."""
    from lapsewatch.plans import backfill
    t = Tables(spark, base)
    return backfill.backfill(_orders(t), t.accounts, t.report_schedule,
                             out or new_job_dir(spark, "backfill"), chunk_size=chunk_size)


def incremental_order_load(spark: SparkSession, base: str, out: str | None = None,
                           batches_per_step: int = 128) -> DataFrame:
    """Merge raw order batches in order into a current-order table."""
    from lapsewatch.sources import incremental
    t = Tables(spark, base)
    return incremental.incremental_order_load(t.order_headers, out or new_job_dir(spark, "order_load"),
                                              batches_per_step=batches_per_step)


# -- streaming ---------------------------------------------------------------------

def _order_feed(spark: SparkSession, base: str) -> DataFrame:
    from lapsewatch.streaming.common import feed_path, read_feed
    return read_feed(spark, feed_path(base, "order_headers"), "order_headers")


def streaming_order_dedup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Current orders kept up to date from the raw order feed as a stream."""
    from lapsewatch.streaming.orders import run_order_feed
    return run_order_feed(_order_feed(spark, base), out or new_job_dir(spark, "order_feed"))


def streaming_daily_order_totals(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Daily order counts and revenue kept current from the raw order feed."""
    from lapsewatch.streaming.orders import daily_totals, run_order_totals
    return daily_totals(run_order_totals(_order_feed(spark, base), out or new_job_dir(spark, "order_totals")))


def streaming_churn_summary(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """The segment churn summary maintained from the order feed stream."""
    from lapsewatch.streaming.orders import churn_summary, run_order_totals
    totals = run_order_totals(_order_feed(spark, base), out or new_job_dir(spark, "order_totals"))
    return churn_summary(totals, Tables(spark, base).accounts, _params(as_of))


def streaming_account_upsert(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The account table kept current from the change feed stream."""
    from lapsewatch.streaming.accounts import streaming_account_upsert as run
    from lapsewatch.streaming.common import feed_path, read_feed
    stream = read_feed(spark, feed_path(base, "account_changes"), "account_changes")
    return run(Tables(spark, base).accounts, stream, out or new_job_dir(spark, "account_feed"))


def streaming_silence_alarms(spark: SparkSession, base: str, churn_days: int = 300, out: str | None = None) -> DataFrame:
    """Alarms raised as accounts fall silent, and cancelled by newer orders, from the order feed stream."""
    from lapsewatch.streaming.silence import run_silence_alarms
    return run_silence_alarms(_order_feed(spark, base), out or new_job_dir(spark, "silence_alarms"), churn_days)


# -- approximate views ---------------------------------------------------------------

def approx_active_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct buyers per month."""
    from lapsewatch.operators import approx
    return approx.approx_active_customers_by_month(_current(spark, base))


def customer_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate lifetime-revenue quantiles per segment."""
    from lapsewatch.operators import approx
    return approx.customer_value_quantiles(profile_frame(spark, base))


def heavy_hitter_customers(spark: SparkSession, base: str) -> DataFrame:
    """Accounts placing an outsized share of all orders."""
    from lapsewatch.operators import approx
    return approx.heavy_hitter_customers(_current(spark, base))


def sampled_churn_rate(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, fraction: float = 0.1) -> DataFrame:
    """Per-segment churn rate from a sample of accounts, with a confidence interval."""
    from lapsewatch.operators import approx
    t = Tables(spark, base)
    return approx.sampled_churn_rate(t.accounts, t.order_headers, _params(as_of), fraction=fraction)


# -- models -------------------------------------------------------------------------

def churn_classifier(spark: SparkSession, base: str, cutoff="1998-01-01", out: str | None = None) -> DataFrame:
    """Churn probability per buying account, trained on non-holdout accounts.

    The holdout area under the ROC curve is logged and saved as a one-row
    metrics table under ``out``.
    """
    from lapsewatch.operators import models
    t = Tables(spark, base)
    scored = models.churn_classifier(t.accounts, _orders(t), cutoff)
    auc = models.holdout_auc(scored)
    out = out or new_job_dir(spark, "churn_classifier")
    spark.createDataFrame([(str(cutoff), float(auc))], "cutoff string, holdout_auc double") \
        .coalesce(1).write.mode("overwrite").parquet(f"{out}/metrics")
    return scored


def customer_clusters(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Four behaviour clusters of buying accounts."""
    from lapsewatch.operators import models
    return models.customer_clusters(profile_frame(spark, base, as_of))


# -- more views over the same data --------------------------------------------------

def segment_churn_trend(spark: SparkSession, base: str) -> DataFrame:
    """Week-over-week change of churned customers and revenue at risk per segment."""
    from lapsewatch.plans import history
    return history.segment_churn_trend(weekly_churn_series(spark, base))


def early_warning_customers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Buyers silent far beyond their own ordering rhythm, before they count as churned."""
    from lapsewatch.operators import activity
    t = Tables(spark, base)
    orders = _orders(t)
    prof = profile_op.customer_profile(t.accounts, orders, as_of)
    return activity.early_warning_customers(orders, prof)


def nation_churn_series(spark: SparkSession, base: str) -> DataFrame:
    """The churn summary per nation on every scheduled report date."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_churn_series(orders, accounts, sched, key="c_nationkey")


def weekly_reactivation_series(spark: SparkSession, base: str) -> DataFrame:
    """Accounts returning from churn between consecutive report dates, with
    the orders and revenue they brought back."""
    from lapsewatch.plans import history
    orders, accounts, sched = _history_inputs(spark, base)
    return history.weekly_reactivation_series(orders, accounts, sched)


def weekly_churn_series_at_last_order(spark: SparkSession, base: str) -> DataFrame:
    """The churn summary on every scheduled report date, by the segment each
    account had when it last ordered (from the account version history)."""
    from lapsewatch.operators.history_segments import segment_at_order_days
    from lapsewatch.plans import history
    from lapsewatch.sources import changes
    orders, accounts, sched = _history_inputs(spark, base)
    versions = changes.account_history_scd2(accounts, Tables(spark, base).account_changes)
    return history.weekly_churn_series(
        orders, accounts, sched, day_keys=lambda days: segment_at_order_days(days, versions, accounts))


def order_facts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Orders with the segment and nation their account had at the time, saved as a table."""
    from lapsewatch.operators import history_segments
    from lapsewatch.sources import changes
    t = Tables(spark, base)
    out = out or new_job_dir(spark, "order_facts")
    history = changes.account_history_scd2(t.accounts, t.account_changes)
    history_segments.order_facts(_orders(t, "o_orderstatus"), history).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def segment_migration_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that the change feed moved between segments, per quarter."""
    from lapsewatch.operators import history_segments
    t = Tables(spark, base)
    return history_segments.segment_migration_matrix(t.accounts, t.account_changes)


def buying_spells(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Each account's order history split at churn-length silences."""
    from lapsewatch.operators import lifecycle
    t = Tables(spark, base)
    return lifecycle.buying_spells(_orders(t), t.accounts, _params(as_of, churn_days=churn_days))


def false_churn_accounts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """Churned accounts whose company still buys through another account."""
    from lapsewatch.operators import lifecycle
    return lifecycle.false_churn_accounts(profile_frame(spark, base, as_of, extra=("c_nationkey",)),
                                          _params(as_of, churn_days=churn_days))


def retention_offer_targets(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned and early-warning accounts by the revenue an offer could recover."""
    from lapsewatch.operators import models
    t = Tables(spark, base)
    return models.retention_offer_targets(t.accounts, _orders(t), as_of)


def customer_revenue_forecast(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What each buying account is expected to spend in the next 90 days."""
    from lapsewatch.operators import models
    t = Tables(spark, base)
    return models.customer_revenue_forecast(t.accounts, _orders(t), as_of)


def report_notifications(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The message announcing each scheduled report, saved per run."""
    from lapsewatch.plans import notifications
    messages = notifications.report_notifications(Tables(spark, base).report_schedule,
                                                  weekly_alert_history(spark, base))
    return notifications.save_notifications(messages, out or new_job_dir(spark, "notifications"))


def compare_report_runs(spark: SparkSession, base: str, run_a: str | None = None, run_b: str | None = None,
                        out: str | None = None) -> DataFrame:
    """Two runs' saved reports figure by figure (default: the last two scheduled
    runs); a run that is not saved under ``out`` yet is saved first."""
    from pyspark.sql import functions as F

    from lapsewatch.plans import backfill, compare
    t = Tables(spark, base)
    if run_a is None or run_b is None:
        last = t.report_schedule.orderBy(F.desc("scheduled_at"), F.desc("run_id")).limit(2).collect()
        if len(last) < 2:
            raise ValueError("the schedule has fewer than two runs to compare")
        run_a, run_b = run_a or last[1]["run_id"], run_b or last[0]["run_id"]
    both = t.report_schedule.filter(F.col("run_id").isin(run_a, run_b))
    unknown = {run_a, run_b} - {r["run_id"] for r in both.select("run_id").distinct().collect()}
    if unknown:
        raise ValueError(f"not in the report schedule: {', '.join(sorted(unknown))}")
    out = out or new_job_dir(spark, "backfill")
    backfill.backfill(_orders(t), t.accounts, both, out)
    return compare.compare_runs(spark, out, run_a, run_b)


def churn_change_points(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The weeks in which a segment's inflow of churned accounts moved to a new level."""
    from lapsewatch.operators import change_points
    t = Tables(spark, base)
    return change_points.churn_change_points(_orders(t), t.accounts, _params(as_of))


def seasonal_segment_anomalies(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, limit: float = 3.5) -> DataFrame:
    """Months in which a segment's revenue departs from its own trend and yearly pattern."""
    from lapsewatch.operators import seasonal
    t = Tables(spark, base)
    return seasonal.seasonal_segment_anomalies(seasonal.monthly_revenue(_orders(t), t.accounts, as_of), limit)


def active_accounts_any_window(spark: SparkSession, base: str, windows=None, out: str | None = None) -> DataFrame:
    """Accounts buying within each window of dates, from daily summaries saved first.

    ``windows`` lists pairs of a first and a last date; by default they are the
    7, 30, 90 and 300 days that end with each report date.
    """
    from lapsewatch.operators import any_window
    from lapsewatch.params import as_date
    t = Tables(spark, base)
    out = out or new_job_dir(spark, "daily_summaries")
    any_window.save_daily_summaries(_orders(t), out)
    asked = (any_window.report_windows(t.report_schedule) if windows is None else
             spark.createDataFrame([(as_date(a), as_date(b)) for a, b in windows], "from_date date, to_date date"))
    return any_window.active_accounts(spark.read.parquet(out), asked)


def company_groups(spark: SparkSession, base: str) -> DataFrame:
    """Accounts of one company, whose name may be spelled differently."""
    from lapsewatch.operators import companies
    return companies.company_groups(Tables(spark, base).accounts)


def churn_hazard_factors(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, churn_days: int = 300) -> DataFrame:
    """How segment, first order value and joining date raise or lower the risk of churning at any age."""
    from lapsewatch.operators import hazard
    t = Tables(spark, base)
    return hazard.churn_hazard_factors(_orders(t), t.accounts, _params(as_of, churn_days=churn_days))


def customer_lifetime_model(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each account is still a customer, and how often it will buy next year."""
    from lapsewatch.operators import lifetime
    t = Tables(spark, base)
    return lifetime.customer_lifetime_model(lifetime.buying_histories(_orders(t), t.accounts, as_of))


def risk_change_drivers(spark: SparkSession, base: str, date_a="1998-06-29", date_b="1998-12-28", churn_days: int = 300) -> DataFrame:
    """The few segments, nations, tiers and order statuses that explain most of a change in revenue at risk."""
    from lapsewatch.operators import drivers
    t = Tables(spark, base)
    params = _params(date_b, churn_days=churn_days)
    return drivers.risk_change_drivers(drivers.revenue_cells(_orders(t, "o_orderstatus"), t.accounts, date_a, date_b, params))


def revenue_bridge(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each year's revenue change per segment by new, returned, growing, shrinking and lost accounts."""
    from lapsewatch.operators import drivers
    t = Tables(spark, base)
    return drivers.revenue_bridge(_orders(t), t.accounts, as_of)


def streaming_order_resolution(spark: SparkSession, base: str, wait_days: int = 7, out: str | None = None) -> DataFrame:
    """Hold orders of unknown accounts until the change feed brings the account, and release each once."""
    from lapsewatch.streaming.common import feed_path, read_feed
    from lapsewatch.streaming.resolution import run_order_resolution
    orders, changes = (read_feed(spark, feed_path(base, table), table) for table in ("order_headers", "account_changes"))
    return run_order_resolution(orders, changes, Tables(spark, base).accounts, out or new_job_dir(spark, "order_resolution"), wait_days)


def offer_outcomes(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, outcome_days: int = 90) -> DataFrame:
    """Of the accounts targeted at a report date, how many ordered again and what they spent, by decile."""
    from lapsewatch.operators import outcomes
    t = Tables(spark, base)
    return outcomes.offer_outcomes(t.accounts, _orders(t), as_of, outcome_days)
