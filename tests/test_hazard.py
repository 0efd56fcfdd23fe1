"""Hazard factors against a direct fit, account by account."""

import numpy as np
import pytest

from lapsewatch import jobs
from lapsewatch.operators.hazard import FACTORS, fit
from tests.compare import duck

ACCOUNTS = """
    WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY ingested_at DESC) = 1),
    dated AS (SELECT c_custkey, upper(trim(c_mktsegment)) AS s, o_orderdate AS d, o_totalprice AS p FROM cur JOIN accounts ON o_custkey = c_custkey
              WHERE o_orderdate <= DATE '1998-12-31'),
    per AS (SELECT c_custkey, s, min(d) AS f, max(d) AS l FROM dated GROUP BY ALL)
    SELECT CASE WHEN DATE '1998-12-31' - l > 300 THEN l - f ELSE DATE '1998-12-31' - f END, DATE '1998-12-31' - l > 300,
           s IS NOT DISTINCT FROM 'BUILDING', s IS NOT DISTINCT FROM 'FURNITURE', s IS NOT DISTINCT FROM 'HOUSEHOLD', s IS NOT DISTINCT FROM 'MACHINERY',
           s IS NULL OR s NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'HOUSEHOLD', 'MACHINERY'),
           ln(1 + greatest(coalesce((SELECT sum(p) FROM dated x WHERE x.c_custkey = per.c_custkey AND x.d = per.f), 0), 0)::DOUBLE), (f - DATE '1992-01-01') / 365.25
    FROM per"""


def slope_and_curve(times, churned, x, b):
    """First and second derivatives of the partial likelihood, summed over the churned accounts."""
    slope, curve = np.zeros(len(b)), np.zeros((len(b), len(b)))
    for i in np.flatnonzero(churned):
        at_risk = x[times >= times[i]]
        w = np.exp(at_risk @ b)
        mean = w @ at_risk / w.sum()
        slope += x[i] - mean
        curve += (at_risk * w[:, None]).T @ at_risk / w.sum() - np.outer(mean, mean)
    return slope, curve


def test_like_a_direct_fit(spark, sf001):
    rows = np.array(duck(sf001).execute(ACCOUNTS).fetchall(), float)
    times, churned, x = rows[:, 0], rows[:, 1] == 1, rows[:, 2:] - rows[:, 2:].mean(0)
    varies = np.ptp(rows[:, 2:], axis=0) > 0
    b = np.zeros(varies.sum())
    for _ in range(12):
        slope, curve = slope_and_curve(times, churned, x[:, varies], b)
        b = b + np.linalg.solve(curve, slope)
    want = dict(zip(np.array(FACTORS)[varies], zip(np.exp(b), np.sqrt(np.diag(np.linalg.inv(curve))))))
    got = {r.factor: (r.hazard_ratio, r.std_error) for r in jobs.churn_hazard_factors(spark, sf001).collect()}
    assert list(got) == list(FACTORS)
    for factor, values in got.items():
        assert values == (pytest.approx(want[factor], rel=1e-5) if factor in want else (None, None))


def test_known_effects_are_recovered(spark):
    rng = np.random.default_rng(6)
    x = np.stack([rng.integers(0, 2, 6000), rng.normal(size=6000)], 1).astype(float)
    life, seen = rng.exponential(400 / np.exp(x @ [0.7, -0.4])), rng.uniform(100, 1500, 6000)
    rows = spark.createDataFrame([(int(min(a, b)), bool(a <= b), *map(float, v)) for a, b, v in zip(life, seen, x)], "t_days int, churned boolean, a double, b double")
    found, errors = fit(rows, ["a", "b"], [0.5, 0.0])
    assert found == pytest.approx([0.7, -0.4], abs=0.1) and (errors < 0.05).all()
