"""Exact top-k search by inner product, one term at a time.

Every component of a vector is a term with a weight.  For each query and each
of its terms, the weighted postings of that term are added to an array with a
score for every candidate of a block.  The best of each block are selected by
partition and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.vectorblocks import packed_blocks, unpack, usable
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Results for each query.
K = 20
#: Weights are components times this, rounded down.
SCALE = 64
#: Queries and candidates in a block.
QUERIES, CANDIDATES = 2048, 16384
#: Postings fewer than this share of a block are scattered; others are added as a whole column.
SPARSE = 0.2


def top_products(vectors: DataFrame, queries: DataFrame, k: int = K, scale: int = SCALE,
                 query_block: int = QUERIES, candidate_block: int = CANDIDATES) -> DataFrame:
    """The ``k`` vectors with the largest integer inner products for each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Rows with a query's own ``vec_id`` are no candidates for it.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``.  A vector that is null or empty, or holds a null or
    non-finite component, takes no part.  Missing components of a shorter
    vector count as 0, and weights stop at 31 bits.  Repeated queries are
    answered once, repeated candidates are found as often as they occur.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates, _ = packed_blocks(_weights(vectors, scale), candidate_block)
    asked, count = packed_blocks(_weights(queries, scale).dropDuplicates(["id"]), query_block)
    columns = ["ids", "sizes", "matrix", "more"]
    pairs = (candidates.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
             .join(asked.select(F.col("block").alias("asked"), *[F.col(c).alias(f"{c}_") for c in columns]), "asked"))
    best = pairs.repartition("asked", "block").mapInPandas(lambda batches: _search(batches, k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _weights(vectors: DataFrame, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    return (vectors.filter(usable(vector) & F.col("vec_id").isNotNull())
            .select(F.col("vec_id").cast("bigint").alias("id"),
                    F.transform(vector, lambda x: F.greatest(F.least(F.floor(x * scale).cast("double"), F.lit(2.0 ** 31 - 1)), F.lit(-2.0 ** 31))).alias("vector")))


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            ids, _, matrix, _ = unpack(row.ids, row.sizes, row.matrix, row.more)
            asked, _, queries, _ = unpack(row.ids_, row.sizes_, row.matrix_, row.more_)
            yield search_block(ids, matrix, asked, queries, k)


def search_block(ids: np.ndarray, matrix: np.ndarray, asked: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The best ``k`` candidates of a block, whose ids ascend, for each query."""
    terms = min(matrix.shape[1], queries.shape[1])
    reach = np.abs(matrix).max(initial=0) * np.abs(queries).max(initial=0) * terms
    kind = np.int32 if reach < 2 ** 31 else np.int64
    postings = []
    for column in matrix.T[:terms].astype(kind):
        rows = np.flatnonzero(column)
        postings.append((rows, column[rows]) if len(rows) < SPARSE * len(ids) else (None, np.ascontiguousarray(column)))
    scores, part = np.empty(len(ids), kind), np.empty(len(ids), kind)
    found = []
    for query, weights in zip(asked, queries[:, :terms].astype(kind)):
        scores[:] = 0
        for t in np.flatnonzero(weights):
            rows, values = postings[t]
            if rows is None:
                np.multiply(values, weights[t], out=part)
                scores += part
            else:
                scores[rows] += values * weights[t]
        a, b = np.searchsorted(ids, query), np.searchsorted(ids, query, "right")
        others = np.concatenate([scores[:a], scores[b:]]) if b > a else scores
        if len(others) > k:
            least = np.partition(others, len(others) - k)[len(others) - k]
            above = np.flatnonzero(others > least)
            best = np.concatenate([above, np.flatnonzero(others == least)[:k - len(above)]])
        else:
            best = np.arange(len(others))
        found.append((np.full(len(best), query), ids[np.where(best < a, best, best + b - a)], others[best].astype(np.int64)))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))
