"""Near-duplicate embeddings by quantised tile products.

Vectors are rounded to 8-bit integers, and how far that moves each one is
measured.  Products of whole tiles of such vectors, widened by these errors,
show which pairs may reach the threshold; only those are computed again in
double precision.  No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.components import components
from lapsewatch.llm.vectorblocks import packed_blocks, unpack, usable
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Cosine from which two vectors are linked.
COSINE = 0.95
#: Vectors along a tile's side.
TILE = 4096
#: Pairs that are computed in double precision at a time.
PAIRS = 200_000


def near_vectors(vectors: DataFrame, cosine: float = COSINE, tile: int = TILE) -> DataFrame:
    """The group of near copies that each vector belongs to.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Returns one row per row: ``vec_id``, ``n_links`` (rows linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept``.  Vectors
    that are null, empty or zero, or hold a null or non-finite component, link
    with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once; repeated rows count as links of each other.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    able = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector", F.when(able, F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = (rows.filter("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    blocks, count = packed_blocks(distinct, tile, "copies")
    blocks = blocks.checkpoint()
    columns = ["ids", "sizes", "matrix", "more"]
    left = blocks.select(*columns, F.col("block").alias("i"), F.explode(F.sequence("block", F.lit(count - 1))).alias("j"))
    right = blocks.select(*[F.col(c).alias(f"{c}_") for c in columns], F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    found = left.join(right, ["i", "j"]).mapInPandas(
        lambda batches: _tiles(batches, cosine), "id bigint, links bigint, other bigint").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    of = (distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("vertex"), "left")
          .select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.join(of, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _quantised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their 8-bit roundings on the scale of each vector, and the length of what rounding took."""
    matrix = matrix / np.abs(matrix).max(1, keepdims=True)  # before squaring, lest it overflow
    unit = matrix / np.sqrt((matrix * matrix).sum(1, keepdims=True))
    scale = np.abs(unit).max(1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    rounded = codes * scale
    return unit, rounded.astype(np.float32), np.sqrt(((unit - rounded) ** 2).sum(1))


def _tiles(batches: Iterator[pd.DataFrame], cosine: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            a, sizes_a, full_a, copies_a = unpack(row.ids, row.sizes, row.matrix, row.more)
            b, sizes_b, full_b, copies_b = unpack(row.ids_, row.sizes_, row.matrix_, row.more_)
            width = max(full_a.shape[1], full_b.shape[1])
            full_a, full_b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (full_a, full_b))
            linked = linked_pairs(full_a, full_b, cosine)
            if (sizes_a != sizes_a[0]).any() or (sizes_b != sizes_a[0]).any():
                linked &= sizes_a[:, None] == sizes_b
            if row.i == row.j:
                np.fill_diagonal(linked, False)
            some_a, some_b = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
            if not len(some_a):
                continue
            linked = linked[np.ix_(some_a, some_b)]
            first_a, first_b = _smallest_reachable(linked, a[some_a], b[some_b])
            yield pd.DataFrame({"id": a[some_a], "links": linked @ copies_b[some_b], "other": first_a})
            # Within one block the rows already tell of all links.
            yield pd.DataFrame({"id": b[some_b], "links": linked.T @ copies_a[some_a] if row.i != row.j else 0, "other": first_b})


def linked_pairs(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have at least this cosine."""
    (unit_a, near_a, error_a), (unit_b, near_b, error_b) = _quantised(a), _quantised(b)
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|; sums of 32-bit floats err by less than 1e-4.
    product = near_a @ near_b.T
    i, j = np.nonzero(product >= cosine - 1e-4 - error_a.max() - (1 + error_a.max()) * error_b.max())
    maybe = product[i, j] >= cosine - 1e-4 - error_a[i] - (1 + error_a[i]) * error_b[j]
    i, j = i[maybe], j[maybe]
    linked = np.zeros(product.shape, bool)
    for k in range(0, len(i), PAIRS):
        at = i[k:k + PAIRS], j[k:k + PAIRS]
        linked[at] = np.einsum("ij,ij->i", unit_a[at[0]], unit_b[at[1]]) >= cosine
    return linked


def _smallest_reachable(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches over the links of a tile."""
    top = np.iinfo(np.int64).max
    first_a, first_b = a.copy(), b.copy()
    while True:
        new_b = np.minimum(first_b, np.array([first_a[column].min(initial=top) for column in linked.T]))
        new_a = np.minimum(first_a, np.array([new_b[row].min(initial=top) for row in linked]))
        if (new_a == first_a).all() and (new_b == first_b).all():
            return first_a, first_b
        first_a, first_b = new_a, new_b
