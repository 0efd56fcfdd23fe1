"""Alarms for accounts that fall silent, raised as time passes.

Orders arrive in the order they landed, and the landing times move the
stream's clock.  An account's state holds its last order date and the alarm
it is in, if any.  Accounts are dealt out over a fixed number of groups, and
the accounts of a group share one entry of the state store, so Python is
called once for each group and not for each account.  A group's timer is set
for the midnight on which the first of its accounts will have been silent for
too long.  When the clock passes it, the alarm is raised although the account
sent no row.

Every micro-batch saves the alarms that it raised or cancelled in a folder of
its own, so a micro-batch repeated after a stop writes the same rows again
instead of more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lapsewatch.streaming.common import run_to_end

#: Rows that land this long before the latest one, in milliseconds, are still in time.
GRACE_MS = 1000
DAY = 86_400_000_000
#: Groups of accounts that share an entry of the state store.  A stream keeps the number it began with.
GROUPS = 4096

#: Times are microseconds since 1970 on the stored clock; ``last_day`` counts days since then.
CHANGES = "o_custkey bigint, raised bigint, last_day int, cancelled bigint"
STATE = "accounts array<bigint>, last_days array<int>, raised array<bigint>, raised_last_days array<int>"
ORDERS = "o_custkey bigint, day int, landed bigint"

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def follow(orders: list[tuple[int, int]], churn_days: int, last_day: int | None = None, raised: int | None = None,
           raised_last_day: int | None = None) -> tuple[dict[int, tuple[int, int | None]], tuple[int, int | None, int | None]]:
    """Go through one account's orders (landing time and order day) and tell which alarms change.

    The last three arguments are the state before.  Returns the last order day
    and the time of cancelling for each alarm by the time it was raised, and the
    state after the orders.
    """
    changes: dict[int, tuple[int, int | None]] = {}
    for landed, day in sorted(orders):
        if last_day is not None and raised is None and landed >= (due := (last_day + churn_days + 1) * DAY):
            raised, raised_last_day = due, last_day
            changes[raised] = (last_day, None)
        last_day = day if last_day is None else max(day, last_day)
        if landed < (last_day + churn_days + 1) * DAY:
            if raised is not None:
                changes[raised] = (raised_last_day, landed)
            raised = raised_last_day = None
        elif raised is None or raised == landed:  # orders landed at the very moment of the alarm still count for it
            raised, raised_last_day = landed, last_day
            changes[raised] = (last_day, None)
    return changes, (last_day, raised, raised_last_day)


def newest_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out orders no newer than one of the same account that landed before: they change no alarm.

    Of a very large buyer only a few rows are left.  The latest landing of each
    batch follows as a row without an account, because it moves the clock.
    """
    for batch in batches:
        orders = pc.drop_null(batch).to_pandas().sort_values(["landed", "day"])
        newest = orders[orders["day"] == orders.groupby("o_custkey")["day"].cummax()].drop_duplicates(["o_custkey", "day"])
        yield pa.RecordBatch.from_pandas(newest, schema=batch.schema, preserve_index=False)
        yield pa.RecordBatch.from_pylist([{"landed": pc.max(batch["landed"]).as_py()}], schema=batch.schema)


def _alarms(churn_days: int):
    def update(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        accounts = {account: tuple(rest) for account, *rest in zip(*state.get, strict=True)} if state.exists else {}
        # Of an account's orders of one day only the first to land can change anything,
        # so a very large buyer needs no more room than the calendar has days.
        first: dict[int, dict[int, int]] = {}
        for frame in () if state.hasTimedOut else frames:
            for account, day, landed in zip(frame["o_custkey"].tolist(), frame["day"].tolist(), frame["landed"].tolist(), strict=True):
                days = first.setdefault(account, {})
                days[day] = min(landed, days.get(day, landed))
        changes: dict[tuple[int, int], tuple[int, int | None]] = {}
        for account, days in first.items():
            changed, accounts[account] = follow([(landed, day) for day, landed in days.items()], churn_days, *accounts.get(account, ()))
            changes |= {(account, raised): change for raised, change in changed.items()}
        # Time has passed for all accounts of the group, also for those without a row.
        clock, next_due = state.getCurrentWatermarkMs() + GRACE_MS, None
        for account, (last_day, raised, _) in accounts.items():
            if raised is None:
                due = (last_day + churn_days + 1) * DAY
                if due // 1000 <= clock:
                    accounts[account] = (last_day, due, last_day)
                    changes[account, due] = (last_day, None)
                else:
                    next_due = due if next_due is None else min(due, next_due)
        state.update(([*accounts], *map(list, zip(*accounts.values(), strict=True))))
        if next_due is not None:
            state.setTimeoutTimestamp(max(next_due // 1000 - GRACE_MS - 1, state.getCurrentWatermarkMs() + 1))
        rows = [(*alarm, *change) for alarm, change in changes.items()]
        yield pd.DataFrame(rows, columns=["o_custkey", "raised", "last_day", "cancelled"]).astype("Int64")

    return update


def silence_changes(stream: DataFrame, churn_days: int) -> DataFrame:
    """The stream of alarms raised, and of the same alarms once they are cancelled."""
    landed = F.expr(f"cast(cast(cast(ingested_at - {EPOCH} as interval second) as decimal(20, 6)) * 1000000 as bigint)")
    rows = (stream.select("o_custkey", F.unix_date("o_orderdate").alias("day"), landed.alias("landed")).mapInArrow(newest_orders, ORDERS)
            .withColumn("clock", F.timestamp_micros("landed")).withWatermark("clock", f"{GRACE_MS} milliseconds"))
    # Rows without an account or a date still move the clock: a condition that
    # reads the clock is not moved ahead of it.
    known = rows.filter(F.when(F.col("clock").isNotNull(), F.col("o_custkey").isNotNull() & F.col("day").isNotNull()))
    grouped = known.withColumn("account_group", F.pmod(F.hash("o_custkey"), F.lit(GROUPS)))
    return grouped.groupBy("account_group").applyInPandasWithState(_alarms(churn_days), CHANGES, STATE, "append", GroupStateTimeout.EventTimeTimeout)


def run_silence_alarms(stream: DataFrame, root: str, churn_days: int = 300, stop_after_batches: int | None = None) -> DataFrame:
    """Follow the order stream to the end of the available input and return all alarms so far.

    One row per account and unbroken time in alarm: ``raised_at``, the
    ``last_order_date`` then, and ``cancelled_at`` if a newer order ended it.
    An account is in alarm from the midnight on which its last order is more
    than ``churn_days`` days old, or from the landing of its first order if that
    is as old already.  Files must arrive in the order their rows landed.
    """
    root = root.rstrip("/")

    def save(changes: DataFrame, epoch_id: int) -> None:
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={epoch_id}")

    run_to_end(silence_changes(stream, churn_days), save, f"{root}/_checkpoint", stop_after_batches)
    return read_alarms(stream.sparkSession, root)


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    """The alarms saved under ``root``, each as it was last changed."""
    saved = spark.read.schema(f"{CHANGES}, batch bigint").parquet(f"{root.rstrip('/')}/changes")

    def time(name: str) -> str:
        return f"{EPOCH} + make_dt_interval(0, 0, 0, cast({name} / cast(1000000 as decimal(7, 0)) as decimal(18, 6)))"

    return (saved.groupBy("o_custkey", "raised").agg(*(F.max_by(c, "batch").alias(c) for c in ("last_day", "cancelled")))
            .filter("cancelled is null or cancelled > raised")
            .select("o_custkey", F.expr(time("raised")).alias("raised_at"), F.date_from_unix_date("last_day").alias("last_order_date"),
                    F.expr(time("cancelled")).alias("cancelled_at")))
