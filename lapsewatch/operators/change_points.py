"""When the number of accounts lapsing each week moved to a new level.

Lapses are counted per segment and week in Spark.  What is left are a few
hundred weeks for each segment, which one task splits at the least cost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.params import ChurnParams
from lapsewatch.plans.history import customer_days

RESULT = "c_mktsegment string, week date, lapses bigint, piece int, level double, cost double"


def weekly_lapses(orders: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """Accounts that became churned, per segment and week (its Monday).

    Every week from a segment's first lapse to the last week ended by the report
    date has a row.  An account lapses on the day on which its last order is
    ``churn_days + 1`` days old, if it hasn't ordered again by then.
    """
    day = F.date_add("day", params.churn_days + 1)
    week = F.trunc(day, "week")
    counts = (customer_days(orders, accounts).filter(F.col("next_day").isNull() | (F.col("next_day") > day))
              .groupBy("c_mktsegment", week.alias("week")).agg(F.count(F.lit(1)).alias("lapses"))
              .filter(F.date_add("week", 6) <= F.lit(params.as_of)))
    last = F.trunc(F.date_sub(F.lit(params.as_of), 6), "week")
    weeks = counts.groupBy("c_mktsegment").agg(F.min("week").alias("_first")).select(
        "c_mktsegment", F.explode(F.sequence("_first", last, F.expr("interval 7 days"))).alias("week"))
    same = weeks["c_mktsegment"].eqNullSafe(counts["c_mktsegment"]) & (weeks["week"] == counts["week"])
    return weeks.join(counts, same, "left").select(weeks["c_mktsegment"], weeks["week"], F.coalesce("lapses", F.lit(0)).alias("lapses"))


def churn_change_points(orders: DataFrame, accounts: DataFrame, params: ChurnParams) -> DataFrame:
    """Weekly lapses of each segment, split where their level changed.

    ``piece`` numbers the parts by time, ``level`` is a part's mean, and
    ``cost`` what the whole split costs (see ``best_split``).
    """
    def split(of: pd.DataFrame) -> pd.DataFrame:
        of = of.sort_values("week")
        lapses = of["lapses"].to_numpy(np.float64)
        starts, cost = best_split(lapses)
        piece = np.searchsorted(starts, np.arange(len(of)), "right")
        level = np.add.reduceat(lapses, starts) / np.diff([*starts, len(of)])
        return of.assign(piece=piece, level=level[piece - 1], cost=round(cost, 4))

    return weekly_lapses(orders, accounts, params).groupBy("c_mktsegment").applyInPandas(split, RESULT)


def best_split(values: np.ndarray) -> tuple[list[int], float]:
    """Where the parts of the cheapest split begin, and its cost.

    A part costs the squared differences from its mean, and every part after
    the first 3 v ln(n) more, where v is half the mean squared difference of
    successive values.  Of equally cheap splits one with the fewest parts is
    taken.  A beginning that is already too expensive without the price of a
    further part can't become the best again and is not tried any more.
    """
    n = len(values)
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(n) if n > 1 else 0.0
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    best, parts, back = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], tried = -price, np.zeros(1, int)
    for end in range(1, n + 1):
        spread = np.maximum(squares[end] - squares[tried] - (sums[end] - sums[tried]) ** 2 / (end - tried), 0)
        costs = best[tried] + spread
        near = tried[costs <= costs.min() + 1e-9 * (1 + squares[-1])]
        back[end] = near[np.argmin(parts[near])]
        best[end], parts[end] = costs.min() + price, parts[back[end]] + 1
        tried = np.append(tried[costs <= best[end] + 1e-9 * (1 + squares[-1])], end)
    starts, at = [], n
    while at:
        at = int(back[at])
        starts.append(at)
    return starts[::-1], float(best[n])
