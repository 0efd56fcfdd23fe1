"""Parameters of a churn report.

A customer is *churned* at a report date when they have ordered at least once
and their last order is more than ``churn_days`` days before that date.  The
risk tier of a churned customer follows a first-match rule on silence and
lifetime revenue; the alert rules compare each segment's rounded share of
revenue at risk and rounded mean silence with fixed thresholds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from decimal import Decimal

DEFAULT_AS_OF = dt.date(1998, 12, 31)
DEFAULT_LAPSED_BEFORE = dt.date(1998, 1, 1)


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    """Accept a ``datetime``, a ``date`` (midnight) or an ISO string."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class ChurnParams:
    """Thresholds of the churn definition, the risk tiers and the alerts.

    ``as_of`` is the report date.  Silence is counted in calendar days from a
    customer's last order date to ``as_of``.
    """

    as_of: dt.date = DEFAULT_AS_OF
    churn_days: int = 300
    # Risk tiers, first match wins:
    #   HIGH   silence > high_days and revenue > high_revenue
    #   MEDIUM medium_days <= silence <= high_days and revenue > medium_revenue
    #   LOW    otherwise
    high_days: int = 400
    high_revenue: Decimal = Decimal("1500000.00")
    medium_days: int = 300
    medium_revenue: Decimal = Decimal("1000000.00")
    # Segment alerts, both strict and tested on rounded values.
    share_threshold: Decimal = Decimal("20.5")
    silence_threshold: int = 510
    # Length of the ranked customer lists.
    top_k: int = 20

    def __post_init__(self):
        object.__setattr__(self, "as_of", as_date(self.as_of))

    def at(self, as_of) -> "ChurnParams":
        """The same parameters at another report date."""
        return replace(self, as_of=as_date(as_of))
