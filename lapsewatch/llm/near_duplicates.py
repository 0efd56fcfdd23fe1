"""Near-duplicate documents by a chosen-path similarity join.

Two documents are linked when their sets of five-word shingles overlap by at
least 75% of their union.  Documents with equal sets are first reduced to one.
The others are dealt into the nodes of several independent trees: a node holds
the documents that share a selected minwise shingle, so linked documents meet
with a chance of at least the similarity, in every tree anew.  A node that is
small enough has its documents compared exhaustively on their full sets.  A
larger one branches by further minwise shingles, and its documents are also
compared in slices that all hold the same few leaders, which connects most of a
group of thousands of copies however alike they are.  Documents that stay apart
from the rest of a node too alike to branch are compared with all of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.components import components
from lapsewatch.llm.shingles import shingle_sets, signatures
from lapsewatch.llm.textblocks import blocks, mix
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Linked documents are this alike at least, in percent of the union.
SIMILARITY = 75
#: The share of pairs at exactly that similarity that the trees bring together.
RECALL = 0.99999
#: Documents, and shingles in all of them, that one node may hold to be compared as a whole.
NODE_DOCS, NODE_SHINGLES = 4096, 6_000_000
#: How often a large node branches, by how many shingles each time, and the leaders of its slices.
LEVELS, BRANCHES, LEADERS = 3, 2, 8


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY, recall: float = RECALL,
                    node_docs: int = NODE_DOCS, node_shingles: int = NODE_SHINGLES) -> DataFrame:
    """The group of near copies that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (whether that is
    the document itself).  A null, empty or blank text has no shingles and is
    linked with nothing.  Repeated rows are copies like any others.  A row
    without ``doc_id`` stands for itself: its ``component_id`` is null and it is
    kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    trees = max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity / 100)))
    places = trees + LEVELS * BRANCHES * trees
    sketch = docs.mapInArrow(
        lambda batches: _sketch(batches, places),
        "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, minima array<int>").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = (sketch.filter("n_shingles > 0 and doc_id is not null").groupBy(*same)
            .agg(F.min("doc_id").alias("id"), F.first("minima").alias("minima")).checkpoint())
    members, alike = _nodes(sets, trees, node_docs, node_shingles)
    groups = components(_links(docs, members, similarity))
    if alike is not None:
        apart = _apart(alike, groups, node_docs, node_shingles)
        if not apart.isEmpty():
            groups = components(_links(docs, apart, similarity).union(groups))
    found = sets.join(groups, sets.id == groups.vertex, "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return sketch.join(found, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _sketch(batches: Iterator[pa.RecordBatch], places: int) -> Iterator[pa.RecordBatch]:
    """Size, a 128-bit fingerprint and the minwise shingles of every document's set."""
    for batch in blocks(batches, "text"):
        values, first = shingle_sets(batch.column("text"))
        sums = []
        for salt in (1, 2):
            total = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(mix(values + np.uint64(salt)), out=total[1:])
            sums.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
        minima = signatures(values, first, places).view(np.int32)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(np.diff(first)),
            "set_a": pa.array(sums[0]), "set_b": pa.array(sums[1]),
            "minima": pa.ListArray.from_arrays(np.arange(len(minima) + 1, dtype=np.int32) * places, minima.ravel())})


def _nodes(sets: DataFrame, trees: int, node_docs: int, node_shingles: int) -> tuple[DataFrame, DataFrame | None]:
    """Which documents are compared together: rows of ``node`` and ``id``.

    Beside them, if there are any, the documents of nodes that are still large
    after the last branching, with their ``n_shingles``.
    """
    at = (sets.select("id", "n_shingles", F.posexplode(F.slice("minima", 1, trees)).alias("tree", "least"))
          .select("id", "n_shingles", "tree", F.xxhash64("tree", "least").alias("node")))
    parts, alike = [], None
    for level in range(LEVELS + 1):
        sizes = (at.groupBy("node").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"),
                                        F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who"),
                                        F.array(*[F.min_by("id", F.xxhash64("id", F.lit(k))) for k in range(LEADERS)]).alias("leaders"))
                 .filter("docs > 1").checkpoint())
        small = (F.col("docs") <= node_docs) & (F.col("shingles") <= node_shingles)
        # Copies usually meet in several trees; the same company is compared once.
        once = sizes.filter(small).groupBy("docs", "who").agg(F.min("node").alias("node")).select("node")
        parts.append(at.join(once, "node").select("node", "id"))
        large = sizes.filter(~small)
        if large.isEmpty():
            break
        inside = at.join(large, "node")
        slices = _slices("docs", "shingles", node_docs, node_shingles)
        parts.append(inside.select(F.xxhash64("node", F.lit("slice"), F.pmod(F.xxhash64("id", "tree"), slices)).alias("node"), "id"))
        parts.append(_leaders(large, slices))
        if level == LEVELS:
            alike = inside.select("node", "id", "n_shingles")
            break
        chosen = [F.element_at("minima", (trees + F.col("tree") * (LEVELS * BRANCHES) + level * BRANCHES + k + 1).cast("int"))
                  for k in range(BRANCHES)]
        at = (inside.join(sets.select("id", "minima"), "id")
              .select("id", "n_shingles", "tree", F.explode(F.array(*[F.xxhash64("node", F.lit(k), c) for k, c in enumerate(chosen)])).alias("node"))
              .checkpoint())
    members = parts[0]
    for part in parts[1:]:
        members = members.union(part)
    return members, alike


def _slices(docs: str, shingles: str, node_docs: int, node_shingles: int) -> Column:
    """Into how many parts documents are cut so that two of them fit a node."""
    return F.ceil(F.greatest(F.col(docs) / (node_docs / 2), F.col(shingles) / (node_shingles / 2)))


def _apart(alike: DataFrame, groups: DataFrame, node_docs: int, node_shingles: int) -> DataFrame:
    """Nodes in which each document not yet connected with most of a large node meets every other one of it.

    Nodes of which most belongs to the same group are taken as one.
    """
    of = (alike.join(groups, alike.id == groups.vertex, "left")
          .select("node", "id", "n_shingles", F.coalesce("component", "id").alias("component")))
    most = (of.groupBy("node", "component").agg(F.count("*").alias("docs"))
            .groupBy("node").agg(F.max_by("component", F.struct("docs", "component")).alias("main")))
    company = (of.join(most, "node").select("main", "id", "n_shingles", (F.col("component") != F.col("main")).alias("apart"))
               .distinct().checkpoint())
    sizes = (company.groupBy("main").agg(
        F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"),
        F.count_if("apart").alias("few"), F.sum(F.when(F.col("apart"), F.col("n_shingles"))).alias("few_shingles"))
        .filter("few > 0").select("main", _slices("docs", "shingles", node_docs, node_shingles).alias("slices"),
                                  _slices("few", "few_shingles", node_docs, node_shingles).alias("few_slices")))
    # Every slice of the node meets every slice of the few in a node of its own.
    rows = company.join(sizes, "main").withColumns({
        "slice": F.pmod(F.xxhash64("id"), "slices"), "few_slice": F.pmod(F.xxhash64("id", F.lit("few")), "few_slices")})
    each = lambda slices: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(slices) - 1))
    met = (rows.select("main", "id", "slice", each("few_slices").alias("few_slice"))
           .union(rows.filter("apart").select("main", "id", each("slices").alias("slice"), "few_slice")))
    return met.select(F.xxhash64("main", "slice", "few_slice", F.lit("apart")).alias("node"), "id").distinct()


def _leaders(large: DataFrame, slices: Column) -> DataFrame:
    """The leaders of each large node, in every one of its slices."""
    each = large.select("node", "leaders", F.explode(F.sequence(F.lit(0).cast("bigint"), slices - 1)).alias("slice"))
    return each.select(F.xxhash64("node", F.lit("slice"), "slice").alias("node"), F.explode("leaders").alias("id"))


def _links(docs: DataFrame, members: DataFrame, similarity: int) -> DataFrame:
    """Links between documents of a node that are enough to connect all that are linked there."""
    wanted = members.groupBy("id").agg(F.collect_set("node").alias("nodes"))
    full = (docs.join(wanted, docs.doc_id == wanted.id).select("id", "nodes", "text")
            .mapInArrow(_full_sets, "id bigint, nodes array<bigint>, shingles binary")
            .select("id", "shingles", F.explode("nodes").alias("node")))
    return full.groupBy("node").applyInPandas(
        lambda node: _forest(node["id"].to_numpy(), node["shingles"], similarity), "a bigint, b bigint")


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text"):
        values, first = shingle_sets(batch.column("text"))
        yield pa.record_batch({"id": batch.column("id"), "nodes": batch.column("nodes"),
                               "shingles": pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())})


def _forest(ids: np.ndarray, shingles: pd.Series, similarity: int) -> pd.DataFrame:
    """Walk over the links among a node's documents, comparing each one reached with all not reached yet."""
    sizes = np.array([len(x) // 8 for x in shingles])
    codes = np.unique(np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    seen = np.zeros(codes.max() + 1, bool)
    left = np.arange(len(ids))
    pool, starts, held = codes, ends - sizes, left  # the documents still compared with, and their shingles
    reached, a, b = np.zeros(len(ids), bool), [], []
    for root in range(len(ids)):
        if reached[root]:
            continue
        reached[root] = True
        todo = [root]
        while todo:
            i = todo.pop()
            if reached[held].mean() > 0.5:
                held = held[~reached[held]]
                if not len(held):
                    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})
                pool = np.concatenate([codes[ends[k] - sizes[k]:ends[k]] for k in held])
                starts = np.cumsum(sizes[held]) - sizes[held]
            own = codes[ends[i] - sizes[i]:ends[i]]
            seen[own] = True
            common = np.add.reduceat(seen[pool], starts, dtype=np.int64)
            seen[own] = False
            linked = held[(100 * common >= similarity * (sizes[i] + sizes[held] - common)) & ~reached[held]]
            reached[linked] = True
            a += [ids[i]] * len(linked)
            b += ids[linked].tolist()
            todo += linked.tolist()
    return pd.DataFrame({"a": np.array(a, np.int64), "b": np.array(b, np.int64)})
