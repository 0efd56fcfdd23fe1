"""Report tables with money and shares rendered as text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsewatch.functions.text import format_currency, format_percent


def segment_display(summary: DataFrame) -> DataFrame:
    """The segment churn summary with ``$1,234.50`` money and ``20.20%`` shares."""
    return summary.select(
        "c_mktsegment", "churned_customers",
        format_currency("revenue_at_risk").alias("revenue_at_risk"),
        format_currency("avg_customer_value").alias("avg_customer_value"),
        "avg_days_silent",
        format_percent("pct_of_total_risk").alias("pct_of_total_risk"),
    )


def tier_display(breakdown: DataFrame) -> DataFrame:
    """The risk tier breakdown with revenue rendered as ``$1,234.50``."""
    return breakdown.select(
        "c_mktsegment", "churn_risk_tier", "customers",
        format_currency("revenue_at_risk").alias("revenue_at_risk"),
    )
