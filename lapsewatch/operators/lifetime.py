"""Which accounts are still customers, and how often they will buy next year.

While an account is alive it buys at a steady rate of its own, and after each
repeat purchase it may leave for good with a probability of its own.  The rates
of all accounts follow a gamma distribution (shape ``r``, rate ``alpha``), the
probabilities a beta distribution (``a``, ``b``).  What an account has done so
far enters only by its repeat purchases, the day of the last one and its age,
so the fit works on the number of accounts per such triple.  Spark evaluates
the likelihood of a handful of parameter values in one pass over these counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.params import as_date
from lapsewatch.sources.locations import ensure_checkpoint_dir

HISTORY = ("repeats", "last_day", "age_days")
PARAMETERS = ("r", "alpha", "a", "b")
#: Distance of the points from which slope and curvature are taken, in logarithms of the parameters.
NEAR = 0.01
#: A gain in the mean log-likelihood that ends the fit, and the most steps it may take.
CLOSE, STEPS = 1e-8, 100
#: Logarithms of the parameters stay within this distance of 0.
FARTHEST = 16.0
#: Points at which the expectation over the probability of leaving is taken.
NODES = 64


def buying_histories(orders: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Per account with orders by ``as_of``: days with orders after the first (``repeats``),
    and days from the first to the last of them and to ``as_of``."""
    as_of = F.lit(as_date(as_of))
    bought = (orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") <= as_of))
              .groupBy("o_custkey", "o_orderdate").agg(F.lit(1).alias("_day"))
              .groupBy("o_custkey").agg(F.count("_day").alias("days"), F.min("o_orderdate").alias("first"), F.max("o_orderdate").alias("last")))
    return accounts.select("c_custkey").join(bought, F.col("c_custkey") == F.col("o_custkey")).select(
        "c_custkey", (F.col("days") - 1).alias("repeats"), F.datediff("last", "first").cast("bigint").alias("last_day"),
        F.datediff(as_of, "first").cast("bigint").alias("age_days"))


def _left_odds(theta: np.ndarray, repeats, last_day, age) -> np.ndarray:
    """Logarithm of the odds that an account left right after its last purchase; without repeats it can't have."""
    r, alpha, a, b = theta
    again = np.maximum(repeats, 1)
    odds = np.log(a) - np.log(b + again - 1) + (r + again) * (np.log(alpha + age) - np.log(alpha + last_day))
    return np.where(repeats > 0, odds, -np.inf)


def log_likelihood(theta: np.ndarray, repeats, last_day, age) -> np.ndarray:
    """Of each history under the parameters ``r``, ``alpha``, ``a`` and ``b``."""
    r, alpha, a, b = theta
    j = np.arange(repeats.max(initial=0))
    products = np.append(0.0, np.cumsum(np.log(r + j) + np.log(b + j) - np.log(a + b + j)))
    bought = products[repeats] + r * np.log(alpha) - (r + repeats) * np.log(alpha + age)
    return bought + np.logaddexp(0.0, _left_odds(theta, repeats, last_day, age))


def mean_likelihoods(counts: DataFrame, thetas: np.ndarray) -> np.ndarray:
    """The mean log-likelihood of an account for each row of parameters, in one pass over ``counts``."""
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, accounts = np.zeros(len(thetas)), 0
        for frame in frames:
            history, n = [frame[c].to_numpy() for c in HISTORY], frame["accounts"].to_numpy()
            total += [n @ log_likelihood(theta, *history) for theta in thetas]
            accounts += n.sum()
        yield pd.DataFrame({"point": range(len(thetas)), "total": total, "accounts": accounts})

    found = (counts.mapInPandas(sums, "point int, total double, accounts bigint")
             .groupBy("point").agg(F.sum("total") / F.sum("accounts")).orderBy("point").collect())
    return np.array([row[1] for row in found])


def _starts(per_day: float) -> np.ndarray:
    """Parameters to begin with, as logarithms, for accounts that buy ``per_day`` times a day on average."""
    return np.log([(r, r / (faster * per_day), a, b) for r in (0.3, 1.0, 3.0) for faster in (1, 3)
                   for a, b in ((0.1, 5.0), (0.5, 2.0), (1.0, 10.0), (2.0, 2.0))])


def fit(counts: DataFrame) -> np.ndarray:
    """The likeliest ``r``, ``alpha``, ``a`` and ``b`` for the ``accounts`` of each history."""
    sums = counts.agg(F.sum(F.col("repeats") * F.col("accounts")), F.sum(F.col("age_days") * F.col("accounts"))).first()
    starts = _starts(max((sums[0] or 0) / max(sums[1] or 0, 1), 1e-8))
    values = mean_likelihoods(counts, np.exp(starts))
    now, value = starts[np.argmax(values)], values.max()
    unit = NEAR * np.eye(4)
    pairs = [(i, j) for i in range(4) for j in range(i)]
    for _ in range(STEPS):
        around = mean_likelihoods(counts, np.exp(now + np.concatenate([unit, -unit, [unit[i] + unit[j] for i, j in pairs]])))
        up, down, both = around[:4], around[4:8], around[8:]
        slope = (up - down) / (2 * NEAR)
        curve = np.diag((up + down - 2 * value) / NEAR ** 2)
        for (i, j), corner in zip(pairs, both):
            curve[i, j] = curve[j, i] = (corner - up[i] - up[j] + value) / NEAR ** 2
        # Where the likelihood isn't curved downwards, the size of the curvature still tells how far to go.
        bends, axes = np.linalg.eigh(curve)
        step = axes @ (axes.T @ slope / np.maximum(np.abs(bends), 1e-7))
        step *= min(1.0, 4 / max(np.abs(step).max(), 1e-300))
        tries = np.clip(now + step * 2.0 ** np.arange(1, -9, -1)[:, None], -FARTHEST, FARTHEST)
        values = mean_likelihoods(counts, np.exp(tries))
        gain = values.max() - value
        if gain > 0:
            now, value = tries[np.argmax(values)], values.max()
        if gain < CLOSE:
            return np.exp(now)
    raise RuntimeError(f"the purchase model didn't settle within {STEPS} steps")


@lru_cache(maxsize=4096)
def _beta_points(a: float, b: float) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights that give the mean of a smooth function over a beta distribution (Gauss-Jacobi)."""
    n, p, q = np.arange(1, NODES), b - 1, a - 1
    s = 2 * n + p + q
    middle = np.append((q - p) / (p + q + 2), (q - p) * (q + p) / (s * (s + 2)))
    m = n[1:]
    side = np.append(4 * (1 + p) * (1 + q) / ((2 + p + q) ** 2 * (3 + p + q)),
                     4 * m * (m + p) * (m + q) * (m + p + q) / (s[1:] ** 2 * (s[1:] + 1) * (s[1:] - 1)))
    points, vectors = np.linalg.eigh(np.diag(middle) + np.diag(np.sqrt(side), 1) + np.diag(np.sqrt(side), -1))
    return np.clip((1 + points) / 2, 1e-15, 1.0), vectors[0] ** 2


def outlook(theta: np.ndarray, repeats, last_day, age, days: int) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each account is alive, and its expected purchases in the next ``days`` days."""
    r, alpha, a, b = theta
    alive = np.exp(-np.logaddexp(0.0, _left_odds(theta, repeats, last_day, age)))
    expected = np.zeros(len(repeats))
    for x in np.unique(repeats):
        leave, weight = _beta_points(float(a), float(b + x))
        same = repeats == x
        # An account that leaves with probability p after each purchase makes (1 - exp(-rate p days)) / p of them.
        still = -np.expm1(-(r + x) * np.log1p(np.outer(days / (alpha + age[same]), leave)))
        expected[same] = still @ (weight / leave)
    return alive, alive * expected


def customer_lifetime_model(histories: DataFrame, days: int = 365) -> DataFrame:
    """``histories`` with ``p_alive``, ``expected_repeats`` in the next ``days`` days, and the fitted parameters.

    Without any history there are no rows.
    """
    ensure_checkpoint_dir(histories.sparkSession)
    histories = histories.checkpoint()
    counts = histories.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("accounts")).checkpoint()
    theta = np.ones(4) if counts.isEmpty() else fit(counts)

    @F.pandas_udf("p_alive double, expected_repeats double")
    def look_ahead(repeats: pd.Series, last_day: pd.Series, age: pd.Series) -> pd.DataFrame:
        alive, expected = outlook(theta, repeats.to_numpy(), last_day.to_numpy(), age.to_numpy(), days)
        return pd.DataFrame({"p_alive": alive, "expected_repeats": expected})

    return (histories.withColumn("_ahead", look_ahead(*HISTORY))
            .select("c_custkey", *HISTORY, "_ahead.*", *[F.lit(float(value)).alias(name) for name, value in zip(PARAMETERS, theta)]))
