"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of a report run's start time: the run id (to the minute), the
# "generated" line of a report and the date used in a notification subject.
RUN_ID_PY_FORMAT = "%Y-%m-%d_%H-%M"
RUN_DATE_FORMAT = "MMMM dd, yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start, end) -> Column:
    """Calendar days from ``start`` to ``end`` (negative when start is later)."""
    return F.datediff(_col(end), _col(start)).cast("bigint")


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def run_label(ts) -> str:
    """The run label ``yyyy-MM-dd_HH-mm`` of a start time (Python side)."""
    return ts.strftime(RUN_ID_PY_FORMAT)


def run_labels(c) -> Column:
    """Run id, title and date label of a start-time column, as a struct.

    The labels show the time as it is stored.  Formatting it as an instant would
    move a start within the hour that daylight saving skips.
    """
    text = _col(c).cast("string")
    day, hour, minute = F.substring(text, 1, 10), F.substring(text, 12, 2), F.substring(text, 15, 2)
    date_label = F.date_format(_col(c).cast("date"), RUN_DATE_FORMAT)
    return F.struct(F.concat(day, F.lit("_"), hour, F.lit("-"), minute).alias("run_id"),
                    F.concat(date_label, F.lit(" at "), hour, F.lit(":"), minute).alias("generated"),
                    date_label.alias("date_label"))


def date_lit(d) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
