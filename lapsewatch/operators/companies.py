"""Accounts that belong to one company although its name is spelled differently.

Names one character apart are found without comparing any two of them.  A name
with its third character left open equals another name left open at the same
place if only that character differs.  A name without one of its characters
equals another name as a whole if that character was inserted.  Each name thus
meets its neighbours through about twice as many keys as it has characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.text import clean_name
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Shorter names must be equal.
SHORTEST = 5


def company_groups(accounts: DataFrame) -> DataFrame:
    """The company of every account: its smallest ``c_custkey``, and how many accounts it has.

    Accounts of one nation are linked if their names are equal but for case and
    surrounding space, or one character was inserted, removed or replaced.
    Links reach on, so a company's names may differ by more.  An account without
    a name or nation is a company of its own.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    named = accounts.select("c_custkey", "c_nationkey", F.upper(clean_name("c_name")).alias("_name"))
    # Equal names are one from here on, known by their smallest account.
    names = (named.dropna(subset=["_name", "c_nationkey"]).groupBy("c_nationkey", "_name")
             .agg(F.min("c_custkey").alias("_first"), F.count(F.lit(1)).alias("_size")).checkpoint())
    least = smallest_linked(name_links(names))
    grouped = names.join(least, "_first", "left").withColumn("company_id", F.coalesce("_least", "_first"))
    sizes = grouped.groupBy("company_id").agg(F.sum("_size").alias("accounts"))
    found = grouped.join(sizes, "company_id").select("c_nationkey", "_name", "company_id", "accounts")
    return named.join(found, ["c_nationkey", "_name"], "left").select(
        "c_custkey", F.coalesce("company_id", "c_custkey").alias("company_id"), F.coalesce("accounts", F.lit(1)).cast("bigint").alias("accounts"))


def name_links(names: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of names one character apart, enough to connect all of them."""
    places = (names.filter(F.length("_name") >= SHORTEST)
              .select("c_nationkey", "_name", "_first", F.explode(F.sequence(F.lit(1), F.length("_name"))).alias("_place"))
              .withColumn("_before", F.expr("substring(_name, 1, _place - 1)")).withColumn("_after", F.expr("substring(_name, _place + 1)")))
    # Names alike but for the open place differ in that character, so there are
    # never more of them than characters.
    alike = Window.partitionBy("c_nationkey", "_before", "_after")
    replaced = places.select(F.col("_first").alias("a"), F.min("_first").over(alike).alias("b"))
    shorter = (places.select("c_nationkey", F.concat("_before", "_after").alias("_name"), F.col("_first").alias("a"))
               .filter(F.length("_name") >= SHORTEST).distinct())
    removed = shorter.join(names.select("c_nationkey", "_name", F.col("_first").alias("b")), ["c_nationkey", "_name"]).select("a", "b")
    return replaced.union(removed).filter("a <> b").distinct()


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key reaches: ``_first`` and ``_least``.

    Every key takes over the smallest key of its neighbours, and then what that
    key has found itself, until nothing changes.  The second step doubles the
    distance covered each time.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    now = both.groupBy(F.col("a").alias("_first")).agg(F.least("a", F.min("b")).alias("_least")).checkpoint()
    while True:
        near = (both.join(now, F.col("b") == F.col("_first")).groupBy("a").agg(F.min("_least").alias("_near")))
        taken = now.join(near, F.col("_first") == F.col("a")).select("_first", F.least("_least", "_near").alias("_least"), F.col("_least").alias("_before"))
        ahead = taken.select(F.col("_first").alias("_at"), F.col("_least").alias("_ahead"))
        after = (taken.join(ahead, F.col("_least") == F.col("_at"))
                 .select("_first", F.least("_least", "_ahead").alias("_least"), "_before").checkpoint())
        if after.filter("_least <> _before").isEmpty():
            return after.select("_first", "_least")
        now = after.select("_first", "_least")
