"""Which parts of the customer base explain a change in revenue at risk, and what each year's revenue change is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numeric import percent
from lapsewatch.functions.text import normalize_segment
from lapsewatch.functions.tiers import risk_tier
from lapsewatch.params import ChurnParams, as_date

#: Attributes that split revenue at risk, by the short names used in the result.
ATTRIBUTES = {"segment": "c_mktsegment", "nation": "c_nationkey", "tier": "churn_risk_tier", "status": "o_orderstatus"}
MONEY = "decimal(38,2)"


def revenue_cells(orders: DataFrame, accounts: DataFrame, date_a, date_b, params: ChurnParams) -> DataFrame:
    """Revenue at risk on both dates per segment, nation, risk tier and order status.

    An account may be in another tier on each date, or churned on one only.
    Orders are summed per account and status before anything else, so a very
    large buyer is a few rows.
    """
    dates = {"a": F.lit(as_date(date_a)), "b": F.lit(as_date(date_b))}
    sums = []
    for name, date in dates.items():
        placed = F.col("o_orderdate") <= date
        sums += [F.sum(F.when(placed, F.col("o_totalprice"))).alias(f"revenue_{name}"),
                 F.max(F.when(placed, F.col("o_orderdate"))).alias(f"last_{name}")]
    parts = (orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") <= F.greatest(*dates.values())))
             .groupBy("o_custkey", "o_orderstatus").agg(*sums))
    account = Window.partitionBy("o_custkey")
    sides = []
    for name, date in dates.items():
        silent = F.datediff(date, F.max(f"last_{name}").over(account))
        tier = risk_tier(silent, F.sum(f"revenue_{name}").over(account), params)
        parts = parts.withColumn(f"tier_{name}", F.when(silent > params.churn_days, tier))
        sides.append(F.struct(F.col(f"tier_{name}").alias("churn_risk_tier"),
                              *[(F.col(f"revenue_{n}") if n == name else F.lit(None)).cast(MONEY).alias(f"revenue_{n}") for n in dates]))
    at_risk = parts.select("o_custkey", "o_orderstatus", F.inline(F.array(*sides))).filter(F.col("churn_risk_tier").isNotNull())
    known = accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"), "c_nationkey")
    return (at_risk.join(known, F.col("o_custkey") == F.col("c_custkey")).groupBy(*ATTRIBUTES.values())
            .agg(*[F.coalesce(F.sum(f"revenue_{n}"), F.lit(0)).cast(MONEY).alias(f"revenue_{n}") for n in dates]))


def risk_change_drivers(cells: DataFrame) -> DataFrame:
    """For every set of attributes, the fewest cells that explain 80% of the change in revenue at risk.

    Cells are taken by how far they changed in the direction of the total, the
    largest first.  Equal changes are ordered by segment, nation, tier and
    status, null first.  ``cells`` come from ``revenue_cells``; nothing is
    returned if the total did not change.
    """
    columns = list(ATTRIBUTES.values())
    names = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(name)) for name, c in ATTRIBUTES.items()])
    split = (cells.cube(*columns)
             .agg(names.alias("attributes"), *[F.sum(c).cast(MONEY).alias(c) for c in ("revenue_a", "revenue_b")])
             .filter(F.col("attributes") != "")
             .withColumn("change", (F.col("revenue_b") - F.col("revenue_a")).cast(MONEY)))
    one_set = Window.partitionBy("attributes")
    total = F.sum("change").over(one_set)
    towards = split.withColumn("_total", F.abs(total).cast(MONEY)).withColumn("_part", F.when(total < 0, -F.col("change")).otherwise(F.col("change")))
    largest_first = one_set.orderBy(F.desc("_part"), *columns)
    before = F.coalesce(F.sum("_part").over(largest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast(MONEY)
    return (towards.withColumn("_before", before).withColumn("cell_no", F.row_number().over(largest_first))
            .filter(F.col("_before") * 5 < F.col("_total") * 4)
            .select("attributes", "cell_no", *columns, "revenue_a", "revenue_b", "change"))


def revenue_bridge(orders: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """How each year's revenue per segment came from that of the year before.

    Every account's difference is new, returned, growing, shrinking or lost
    revenue; falls are negative.  ``retained_pct`` is the share of the opening
    revenue that the accounts of the year before brought again.
    """
    as_of = F.lit(as_date(as_of))
    yearly = (orders.filter(F.col("o_custkey").isNotNull() & (F.col("o_orderdate") <= as_of))
              .groupBy("o_custkey", F.year("o_orderdate").alias("year")).agg(F.coalesce(F.sum("o_totalprice"), F.lit(0)).cast(MONEY).alias("now")))
    by_year = Window.partitionBy("o_custkey").orderBy("year")
    last_year, next_year = F.lag("year").over(by_year), F.lead("year").over(by_year)
    went_on = last_year == F.col("year") - 1
    none = F.lit(0).cast(MONEY)
    known = (yearly.withColumn("_kind", F.when(last_year.isNull(), "new").when(went_on, "both").otherwise("returned"))
             .withColumn("_before", F.when(went_on, F.lag("now").over(by_year)).otherwise(none))
             .withColumn("_stops", (F.col("year") < F.year(as_of)) & F.coalesce(next_year != F.col("year") + 1, F.lit(True))))
    this = F.struct("year", "_kind", F.col("_before").alias("opening"), F.col("now").alias("closing"))
    lost = F.struct((F.col("year") + 1).alias("year"), F.lit("lost").alias("_kind"), F.col("now").alias("opening"), none.alias("closing"))
    steps = known.select("o_custkey", F.inline(F.when(F.col("_stops"), F.array(this, lost)).otherwise(F.array(this))))
    segments = accounts.select("c_custkey", normalize_segment("c_mktsegment").alias("c_mktsegment"))
    change, kind = F.col("closing") - F.col("opening"), F.col("_kind")
    columns = {"opening_revenue": F.col("opening"), "new_revenue": F.when(kind == "new", change), "returned_revenue": F.when(kind == "returned", change),
               "growth_revenue": F.when((kind == "both") & (change > 0), change), "shrinkage_revenue": F.when((kind == "both") & (change < 0), change),
               "lost_revenue": F.when(kind == "lost", change), "closing_revenue": F.col("closing")}
    sums = (steps.join(segments, F.col("o_custkey") == F.col("c_custkey")).groupBy("year", "c_mktsegment")
            .agg(*[F.coalesce(F.sum(value), F.lit(0)).cast(MONEY).alias(name) for name, value in columns.items()]))
    kept = (F.col("opening_revenue") + F.col("growth_revenue") + F.col("shrinkage_revenue") + F.col("lost_revenue")).cast(MONEY)
    return sums.withColumn("retained_pct", percent(kept, "opening_revenue", 2, MONEY))
