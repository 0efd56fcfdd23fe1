"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words.  Documents are first taken in
whole copies as often as the target asks of all of them.  What is left is
filled with a sample: each document draws a random number, its odds are
divided by the odds of being included, and the documents with the smallest
quotients are taken until the words are reached.  Those that no longer fit are
passed over for smaller ones.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (5, 2, 1)
#: How often a document may be taken at most.
COPIES = 3
#: Documents among which the border of a sample is drawn exactly.
BORDER = 500

WORD = r"[^\x20\x09-\x0D]+"


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, copies: int = COPIES, seed: int = 7) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  The mix is as large as all documents together.  A source's target
    is its share by weight, at most ``copies`` times its own words; what that
    leaves over is shared again among the others.  Returns one row per row of
    ``docs``: ``doc_id``, ``source``, ``size`` in words (a null text has none),
    ``source_size``, ``target`` and ``copies``.  The same rows and ``seed``
    give the same mix.  Repeated rows draw the same number; a null ``doc_id``
    is one more number to draw from.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")).checkpoint()
    sources = targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")), weights, copies)
    rows = _with_source(rows, sources)
    ratio = F.col("target") / F.greatest("source_size", F.lit(1))
    whole = F.floor(F.round(ratio, 12))
    drawn = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0 ** 53)
    rows = rows.withColumns({"whole": whole, "part": F.greatest(ratio - whole, F.lit(0.0))})
    quotient = _odds(drawn) / _odds(F.greatest("part", F.lit(1e-12)))
    rows = rows.withColumn("rank", quotient / (1 + quotient))
    rows = rows.withColumn("slice", F.floor(F.col("rank") * F.ceil(F.col("docs") / BORDER))).checkpoint()
    steps = _sample(rows)
    taken = F.expr("""exists(steps, s -> size > 0 and size <= s.most and slice > s.after
                             and (slice < s.border or slice = s.border and array_contains(s.ranks, rank)))""")
    rows = _with_source(rows, steps).withColumn("taken", F.coalesce(taken, F.lit(False)))
    # One more document where that comes nearer to the target; repeated rows share a rank and go together.
    more = (rows.filter("not taken and size > 0 and size < 2 * gap").groupBy("source", "rank").agg(F.sum("size").alias("size"), F.first("gap").alias("gap"))
            .filter("size < 2 * gap").groupBy("source").agg(F.min_by("rank", F.struct("size", "rank")).alias("more")))
    return (_with_source(rows, more)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("whole") + (F.col("taken") | F.coalesce(F.expr("size > 0 and rank = more"), F.lit(False))).cast("int")).cast("int").alias("copies")))


def _sample(rows: DataFrame) -> DataFrame:
    """Which documents fill the part of each source's target that whole copies leave, and the ``gap`` that stays.

    Words are summed by slices of the ranking, and only the slice in which they
    are reached is gone through document by document.  Documents that do not
    fit what is left there are set aside, and the slices behind it are filled
    in the same way, until nothing left is small enough.
    """
    steps = []
    state = rows.groupBy("source").agg(F.first(F.col("part") * F.col("source_size")).alias("gap")).withColumn("border", F.lit(-1).cast("bigint"))
    while True:
        left = _with_source(rows.select("source", "rank", "size", "slice"), state.select("source", "gap", F.col("border").alias("after"))).filter("slice > after and size > 0 and size <= gap")
        upto = Window.partitionBy("source").orderBy("slice")
        slices = (left.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
                  .withColumn("before", F.sum("words").over(upto) - F.col("words")))
        border = (slices.filter("before < gap").groupBy("source").agg(F.max("slice").alias("border"), F.max_by(F.col("gap") - F.col("before"), "slice").alias("room")))
        step = (_with_source(left, border).filter("slice = border").groupBy("source")
                .applyInPandas(_fill, "source string, after bigint, most double, border bigint, ranks array<double>, gap double").checkpoint())
        if step.isEmpty():
            break
        steps.append(step)
        state = step
    if not steps:
        return state.selectExpr("source", "gap", "cast(array() as array<struct<after:bigint,most:double,border:bigint,ranks:array<double>>>) steps")
    return reduce(DataFrame.union, steps).groupBy("source").agg(
        F.min_by("gap", F.struct("gap", "border")).alias("gap"), F.collect_list(F.struct("after", "most", "border", "ranks")).alias("steps"))


def targets(sources: DataFrame, weights: tuple[float, ...], copies: int) -> DataFrame:
    """Add each source's ``target`` to a table of sources with their ``source_size``."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
              .withColumn("limit", F.col("source_size") * F.lit(float(copies)))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    # Raise the words per weight for all sources alike; those whose limit is low fill up first.
    order, every = Window.orderBy("full_at", "source"), Window.partitionBy()
    level = ((F.sum("source_size").over(every) - (F.sum("limit").over(order) - F.col("limit")))
             / (F.sum("weight").over(every) - (F.sum("weight").over(order) - F.col("weight"))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.min_by(F.col("level"), F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source"))).over(every))
            .withColumn("target", F.least("limit", F.col("level") * F.col("weight"))).drop("weight", "limit", "full_at", "level"))


def _with_source(rows: DataFrame, more: DataFrame) -> DataFrame:
    more = more.withColumnRenamed("source", "of_source")
    return rows.join(more, rows.source.eqNullSafe(more.of_source), "left").drop("of_source")


def _odds(p: Column) -> Column:
    return p / (1 - p)


def _fill(border: pd.DataFrame) -> pd.DataFrame:
    """Take documents in rank order wherever they fit the room; repeated rows share a rank and go together."""
    first, room, ranks = border.iloc[0], float(border["room"].iloc[0]), []
    for rank, size in border.groupby("rank")["size"].sum().items():
        if size <= room:
            ranks.append(rank)
            room -= size
    return pd.DataFrame({"source": [first["source"]], "after": [first["after"]], "most": [first["gap"]], "border": [first["border"]], "ranks": [ranks], "gap": [room]})
