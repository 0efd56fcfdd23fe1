"""How the targeting of offers turned out, once the days after it have passed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.models import retention_offer_targets
from lapsewatch.params import as_date
from lapsewatch.sources.locations import ensure_checkpoint_dir

MONEY = "decimal(38,2)"


def spent_after(orders: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Per account with orders in the ``days`` days after ``as_of``: the exact sum of their prices."""
    after = F.col("o_orderdate").between(as_of + dt.timedelta(days=1), as_of + dt.timedelta(days=days))
    return (orders.filter(F.col("o_custkey").isNotNull() & after).groupBy(F.col("o_custkey").alias("c_custkey"))
            .agg(F.coalesce(F.sum("o_totalprice"), F.lit(0)).cast(MONEY).alias("spent")))


def by_decile(targets: DataFrame, spent: DataFrame) -> DataFrame:
    """Targets by decile of ``target_rank``, with how many ordered again and what they ``spent``.

    Decile 1 holds the highest expected revenue; with fewer than ten targets some are missing.
    """
    total = max(targets.count(), 1)
    decile = F.expr(f"cast((10 * target_rank + {total - 1}) div {total} as int)")
    return (targets.join(spent, "c_custkey", "left").groupBy(decile.alias("decile"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("expected_revenue").alias("expected_revenue"), F.count("spent").alias("ordered_again"),
                 F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY).alias("revenue")))


def offer_outcomes(accounts: DataFrame, orders: DataFrame, as_of, outcome_days: int = 90) -> DataFrame:
    """What became of the accounts targeted at ``as_of`` in the ``outcome_days`` days after it."""
    as_of = as_date(as_of)
    ensure_checkpoint_dir(orders.sparkSession)
    # Saved, as two steps read the targets and the model behind them is fitted anew each time.
    return by_decile(retention_offer_targets(accounts, orders, as_of).checkpoint(), spent_after(orders, as_of, outcome_days))
