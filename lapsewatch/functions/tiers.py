"""Risk tier of a churned customer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.params import ChurnParams

HIGH, MEDIUM, LOW = "HIGH", "MEDIUM", "LOW"
TIERS = (HIGH, MEDIUM, LOW)


def risk_tier(days, revenue, params: ChurnParams) -> Column:
    """HIGH, MEDIUM or LOW by silence and lifetime revenue, first match wins.

    Null revenue never passes a revenue test, so it gives LOW.  The rule is
    not monotonic: a customer worth between the two revenue floors is MEDIUM
    up to ``high_days`` of silence and LOW after.
    """
    d = F.col(days) if isinstance(days, str) else days
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    high = (d > params.high_days) & (r > F.lit(params.high_revenue))
    medium = d.between(params.medium_days, params.high_days) & (r > F.lit(params.medium_revenue))
    return (F.when(high, F.lit(HIGH))
             .when(medium, F.lit(MEDIUM))
             .otherwise(F.lit(LOW)))
