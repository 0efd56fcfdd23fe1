"""The purchase-and-dropout model against a plain search, and on buyers simulated from known parameters."""

from math import lgamma

import numpy as np
import pytest

from lapsewatch import jobs
from lapsewatch.operators.lifetime import customer_lifetime_model, outlook


def plain_mean(theta, histories):
    """The mean log-likelihood, with gamma and beta functions written out for each account."""
    r, alpha, a, b = theta

    def beta(p, q):
        return lgamma(p) + lgamma(q) - lgamma(p + q)

    total = 0.0
    for x, last, age in histories:
        alive = beta(a, b + x) - beta(a, b) - (r + x) * np.log(alpha + age)
        left = beta(a + 1, b + x - 1) - beta(a, b) - (r + x) * np.log(alpha + last) if x else -np.inf
        total += lgamma(r + x) - lgamma(r) + r * np.log(alpha) + np.logaddexp(alive, left)
    return total / len(histories)


def test_no_other_parameters_are_likelier(spark, sf0001):
    rows = jobs.customer_lifetime_model(spark, sf0001).collect()
    histories = [(r.repeats, r.last_day, r.age_days) for r in rows]
    found = {(r.r, r.alpha, r.a, r.b) for r in rows}
    assert len(found) == 1 and all(0 <= r.p_alive <= 1 and r.expected_repeats >= 0 for r in rows)
    assert all(r.p_alive == 1 for r in rows if r.repeats == 0)
    reached = plain_mean(*found, histories)
    rng = np.random.default_rng(3)
    for start in (np.log(list(found)[0]), np.log([1, 100, 1, 3]), np.log([0.5, 30, 0.2, 2])):
        now, best, width = start, plain_mean(np.exp(start), histories), 1.0
        for _ in range(500):
            other = now + rng.normal(size=4) * width
            value = plain_mean(np.exp(np.clip(other, -16, 16)), histories)
            width *= 1.3 if value > best else 0.94
            width = max(width, 1e-3)
            if value > best:
                now, best = other, value
        assert best < reached + 1e-4


def simulated(rng, n, r, alpha, a, b, ahead):
    """Made-up buyers drawn from the model: their histories, and their purchases in the ``ahead`` days after."""
    rows, later = [], 0
    for key in range(n):
        rate, leave, age = rng.gamma(r, 1 / alpha), rng.beta(a, b), int(rng.integers(500, 2500))
        time, times = 0.0, []
        while (time := time + rng.exponential(1 / rate)) < age + ahead:
            times.append(time)
            if rng.random() < leave:
                break
        past = [t for t in times if t <= age]
        later += len(times) - len(past)
        rows.append((key, len(past), int(max(past, default=0)), age))
    return rows, later


def test_known_parameters_are_recovered(spark):
    known = (1.5, 200.0, 0.8, 4.0)
    rows, later = simulated(np.random.default_rng(11), 8000, *known, 365)
    result = customer_lifetime_model(spark.createDataFrame(rows, "c_custkey bigint, repeats bigint, last_day bigint, age_days bigint")).toPandas()
    assert tuple(result.loc[0, ["r", "alpha", "a", "b"]]) == pytest.approx(known, rel=0.25)
    assert result["expected_repeats"].sum() == pytest.approx(later, rel=0.05)


def test_expected_purchases_like_a_sum_over_many_probabilities():
    theta, age = np.array([0.7, 50.0, 0.6, 2.5]), np.array([0, 900, 2500])
    repeats, last = np.array([0, 3, 400]), np.array([0, 300, 2490])
    alive, expected = outlook(theta, repeats, last, age, 365)
    rng = np.random.default_rng(5)
    for i in range(3):
        p, rate = rng.beta(0.6, 2.5 + repeats[i], 400_000), rng.gamma(0.7 + repeats[i], 1 / (50.0 + age[i]), 400_000)
        assert expected[i] / alive[i] == pytest.approx(np.mean(-np.expm1(-rate * p * 365) / p), rel=0.02)


@pytest.mark.parametrize("rows", [[], [(1, 0, 0, 0)], [(1, 0, 0, 900), (2, 0, 0, 30)], [(1, 5, 100, 100)] * 3])
def test_few_or_equal_histories(spark, rows):
    result = customer_lifetime_model(spark.createDataFrame(rows, "c_custkey bigint, repeats bigint, last_day bigint, age_days bigint")).collect()
    assert len(result) == len(rows) and all(np.isfinite([r.p_alive, r.expected_repeats]).all() for r in result)
