"""Customer life cycle between report dates: reactivation, tier moves and
survival curves.  Each is one partially aggregated pass over orders with
per-date conditional aggregates, never a pairing of customers with dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import clean_name, normalize_segment
from lapsewatch.functions.tiers import risk_tier
from lapsewatch.operators.profile import churned
from lapsewatch.params import ChurnParams, as_date

MONEY = "decimal(38,2)"


def _accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"))


def _state_at(orders: DataFrame, date, tag: str):
    """Conditional aggregates describing a customer at ``date`` using only
    orders dated on or before it."""
    upto = F.col("o_orderdate") <= F.lit(date)
    return [
        F.count(F.when(upto, 1)).alias(f"n_{tag}"),
        F.sum(F.when(upto, F.col("o_totalprice"))).cast(MONEY).alias(f"rev_{tag}"),
        F.max(F.when(upto, F.col("o_orderdate"))).alias(f"last_{tag}"),
    ]


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())


def reactivated_customers(orders: DataFrame, accounts: DataFrame, date_a, date_b,
                          params: ChurnParams = ChurnParams()) -> DataFrame:
    """Customers churned at ``date_a`` who ordered again by ``date_b``."""
    a, b = as_date(date_a), as_date(date_b)
    after = (F.col("o_orderdate") > F.lit(a)) & (F.col("o_orderdate") <= F.lit(b))
    g = _dated(orders).groupBy("o_custkey").agg(
        *_state_at(orders, a, "a"),
        F.min(F.when(after, F.col("o_orderdate"))).alias("return_date"),
        F.count(F.when(after, 1)).alias("orders_after"),
        F.sum(F.when(after, F.col("o_totalprice"))).cast(MONEY).alias("revenue_after"))
    silent = F.datediff(F.lit(a), F.col("last_a"))
    hit = g.filter((F.col("n_a") >= 1) & (silent > params.churn_days) & (F.col("orders_after") >= 1))
    j = hit.join(_accounts(accounts), hit["o_custkey"] == F.col("c_custkey"))
    return j.select("c_custkey", "c_mktsegment", silent.cast("bigint").alias("days_silent_at_a"),
                    "return_date", F.col("orders_after").cast("bigint"), "revenue_after")


def tier_transitions(orders: DataFrame, accounts: DataFrame, date_a, date_b,
                     params: ChurnParams = ChurnParams()) -> DataFrame:
    """Counts of customers by risk state at ``date_a`` and at ``date_b``.

    States: NEW (no order yet), HIGH / MEDIUM / LOW when churned, ACTIVE
    otherwise.  Customers are those with an order by ``date_b``.
    """
    a, b = as_date(date_a), as_date(date_b)
    g = _dated(orders).groupBy("o_custkey").agg(*_state_at(orders, a, "a"), *_state_at(orders, b, "b"))

    def state(tag, date):
        days = F.datediff(F.lit(date), F.col(f"last_{tag}"))
        return (F.when(F.col(f"n_{tag}") == 0, F.lit("NEW"))
                 .when(days > params.churn_days, risk_tier(days, F.col(f"rev_{tag}"), params))
                 .otherwise(F.lit("ACTIVE")))
    known = g.filter(F.col("n_b") >= 1).join(
        accounts.select(F.col("c_custkey").alias("o_custkey")), "o_custkey")
    return (known.groupBy(state("a", a).alias("from_state"), state("b", b).alias("to_state"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))
            .orderBy("from_state", "to_state"))


def survival_curve(orders: DataFrame, accounts: DataFrame, params: ChurnParams = ChurnParams()) -> DataFrame:
    """Kaplan-Meier curve of buying lifetime per segment.

    A customer churned at ``as_of`` is an event at (last - first order day);
    an active one is censored at (as_of - first order day).  Customers are
    reduced to (segment, duration, event) counts first, so the per-segment
    windows run over at most one row per distinct duration.
    """
    as_of = params.as_of
    upto = _dated(orders).filter(F.col("o_orderdate") <= F.lit(as_of))
    per = upto.groupBy("o_custkey").agg(F.min("o_orderdate").alias("first"), F.max("o_orderdate").alias("last"))
    per = per.join(_accounts(accounts), per["o_custkey"] == F.col("c_custkey"))
    event = F.datediff(F.lit(as_of), F.col("last")) > params.churn_days
    duration = F.when(event, F.datediff("last", "first")).otherwise(F.datediff(F.lit(as_of), F.col("first")))
    cells = (per.select("c_mktsegment", duration.cast("bigint").alias("t_days"), event.alias("event"))
             .groupBy("c_mktsegment", "t_days")
             .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("event"), 1)).alias("events")))
    desc = Window.partitionBy("c_mktsegment").orderBy(F.desc("t_days")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumn("at_risk", F.sum("n").over(desc)).filter(F.col("events") > 0)
    factor = 1 - F.col("events") / F.col("at_risk")
    asc = Window.partitionBy("c_mktsegment").orderBy("t_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zeros = F.sum(F.when(factor <= 0, 1).otherwise(0)).over(asc)
    logs = F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(asc)
    return cells.select(
        "c_mktsegment", "t_days", F.col("at_risk").cast("bigint"), F.col("events").cast("bigint"),
        F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(logs)).cast("double").alias("survival"),
    ).orderBy(F.asc_nulls_first("c_mktsegment"), "t_days")


def buying_spells(orders: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """Each account's order history up to the report date, split wherever it was
    silent for more than ``churn_days``.

    Orders are summed per account and day first, so an account's windows hold
    at most one row per calendar day.
    """
    days = (orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") <= F.lit(params.as_of)))
            .groupBy(F.col("o_custkey").alias("c_custkey"), "o_orderdate")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("o_totalprice").alias("revenue"))
            .join(accounts.select("c_custkey"), "c_custkey"))
    by_day = Window.partitionBy("c_custkey").orderBy("o_orderdate")
    gap = F.datediff("o_orderdate", F.lag("o_orderdate").over(by_day))
    starts = F.when(gap <= params.churn_days, 0).otherwise(1)
    spells = (days.withColumn("_starts", starts).withColumn("spell_no", F.sum("_starts").over(by_day).cast("int"))
              .groupBy("c_custkey", "spell_no")
              .agg(F.min("o_orderdate").alias("start_date"), F.max("o_orderdate").alias("end_date"),
                   F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    following = F.lead("start_date").over(Window.partitionBy("c_custkey").orderBy("spell_no"))
    return (spells.withColumn("_next", following)
            .withColumn("silent_days", F.datediff(F.coalesce("_next", F.lit(params.as_of)), "end_date").cast("bigint"))
            .withColumn("outcome", F.when(F.col("_next").isNotNull(), "returned")
                        .when(F.col("silent_days") > params.churn_days, "churned").otherwise("active"))
            .drop("_next"))


def false_churn_accounts(profile: DataFrame, params: ChurnParams) -> DataFrame:
    """Churned accounts whose company still buys through another account.

    Accounts of equal name (but for case and surrounding space) and nation are
    one company; ``profile`` carries ``c_nationkey``.  The accounts still buying
    are reduced to one row per company before the churned ones meet them.
    """
    named = profile.withColumn("_company", F.upper(clean_name("c_name"))).dropna(subset=["_company", "c_nationkey"])
    company = ["_company", "c_nationkey"]
    latest = F.struct("last_order_date", -F.col("c_custkey"))
    buying = (named.filter(F.col("days_since_last_order") <= params.churn_days).groupBy(*company)
              .agg(F.count(F.lit(1)).alias("active_accounts"), F.max_by("c_custkey", latest).alias("active_custkey"),
                   F.max("last_order_date").alias("active_last_order_date")))
    return churned(named, params).join(buying, company).select(
        "c_custkey", "total_revenue", "days_since_last_order",
        "active_accounts", "active_custkey", "active_last_order_date")
