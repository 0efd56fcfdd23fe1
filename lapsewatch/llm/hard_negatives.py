"""Mine hard negatives: rows of another label that score almost like a positive.

Anchors and candidates meet in tiles of whole numbers.  Each tile is multiplied
by Strassen's recursion, whose additions are exact on 64-bit integers.  A first
pass over the tiles keeps each anchor's best rows of its own label, its
positives.  A second keeps the best rows of other labels within the window of
scores that each positive opens.  What a tile keeps is never more than what is
asked for, and the best of two tiles are found among the best of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.vectorblocks import packed_blocks, unpack, usable
from lapsewatch.sources.locations import ensure_checkpoint_dir

#: Positives of each anchor, and negatives of each positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LEAST, MOST = 50, 95
#: Weights are components times this, rounded down.
SCALE = 256
#: Anchors and candidates in a tile.
ANCHORS, CANDIDATES = 512, 8192
#: Products with a side of at most this length are not divided further.
LEAF = 32

_PACKED = ["ids", "sizes", "matrix", "more"]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, anchor_block: int = ANCHORS, candidate_block: int = CANDIDATES) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the window.

    Both tables need ``vec_id``, ``embedding`` and a whole number as ``label``;
    other columns are ignored.  A row's score is its inner product with the
    anchor; higher scores come first, ties by the smaller ``vec_id``.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  A positive without a row in its
    window, and one with a score below 0, has no result.

    A row without ``vec_id``, label or vector, or with a component that is null
    or not finite, takes no part.  Rows with the same ``vec_id`` count as one,
    the first by label and vector.  Missing components of a shorter vector count
    as 0.  Scores beyond 64 bits raise an error.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    candidates, tiles = packed_blocks(_weights(vectors), candidate_block, "label")
    asked, count = packed_blocks(_weights(anchors), anchor_block, "label")
    candidates, asked = candidates.checkpoint(), asked.checkpoint()

    best = _in_tiles(candidates, asked.selectExpr("*", "cast(null as binary) anchor_ids", "cast(null as binary) scores"), tiles,
                     own_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    positives = _first(best, ["anchor_id"], "positive_score", "positive_id", POSITIVES).drop("rank").checkpoint()

    windows = (positives.filter("positive_score >= 0").select("anchor_id", "positive_score").distinct()
               .withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(count)).cast("int")).groupBy("block")
               .applyInPandas(_pack_windows, "block int, anchor_ids binary, scores binary"))
    near = _in_tiles(candidates, asked.join(windows, "block"), tiles, other_labels,
                     "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    found = _first(near, ["anchor_id", "positive_score"], "negative_score", "negative_id", NEGATIVES)
    return positives.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _weights(vectors: DataFrame) -> DataFrame:
    """``id``, ``label`` and ``vector`` of whole numbers, one row for each ``vec_id``."""
    vector = F.col("embedding").cast("array<double>")
    rows = (vectors.filter(usable(vector) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"),
                    F.transform(vector, lambda x: F.floor(x * SCALE).cast("double")).alias("vector")))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*")


def _first(rows: DataFrame, of: list[str], score: str, number: str, k: int) -> DataFrame:
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), number)))
            .filter(F.col("rank") <= k))


def _pack_windows(of: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"block": [of["block"].iloc[0]], "anchor_ids": [of["anchor_id"].to_numpy(np.int64).tobytes()],
                         "scores": [of["positive_score"].to_numpy(np.int64).tobytes()]})


def _in_tiles(candidates: DataFrame, asked: DataFrame, tiles: int, keep: Callable[..., pd.DataFrame], schema: str) -> DataFrame:
    """What ``keep`` finds in each tile.  The candidates of a tile stay in place, and all blocks of anchors come past them."""
    here = candidates.select("block", F.lit(-1).alias("part"), *_PACKED, F.lit(None).cast("binary").alias("anchor_ids"), F.lit(None).cast("binary").alias("scores"))
    past = asked.select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), F.col("block").alias("part"), *_PACKED, "anchor_ids", "scores")
    rows = here.union(past).repartition(tiles, "block").sortWithinPartitions("block", "part")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = None
        for batch in batches:
            for row in batch.itertuples():
                ids, _, matrix, labels = unpack(row.ids, row.sizes, row.matrix, row.more)
                if row.part < 0:
                    block, held = row.block, (ids, labels, matrix)
                elif row.block == block:
                    windows = [np.frombuffer(part, np.int64) for part in (row.anchor_ids, row.scores)] if row.scores else []
                    yield keep(ids, labels, tile_products(matrix, held[2]), *held[:2], *windows)

    return rows.mapInPandas(search, schema)


def tile_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """All inner products of two matrices of whole numbers with one vector a row."""
    terms = min(anchors.shape[1], candidates.shape[1])
    a, b = anchors[:, :terms], candidates[:, :terms]
    if 100 * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * terms >= 2.0 ** 63:
        raise ValueError("embeddings with components as large as these have scores beyond 64 bits")
    return strassen(a.astype(np.int64), b.astype(np.int64).T)


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two 64-bit integer matrices by seven products of their quarters.

    Odd sides are filled up with a row or column of zeros.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        # Below 2**53 the floating-point product is exact and much faster.
        if np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * k < 2.0 ** 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.empty((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    p = strassen(a11 + a22, b11 + b22)
    c11[:], c22[:] = p, p
    p = strassen(a21 + a22, b11)
    c21[:] = p
    c22 -= p
    p = strassen(a11, b12 - b22)
    c12[:] = p
    c22 += p
    p = strassen(a22, b21 - b11)
    c11 += p
    c21 += p
    p = strassen(a11 + a12, b22)
    c11 -= p
    c12 += p
    c22 += strassen(a21 - a11, b11 + b12)
    c11 += strassen(a12 - a22, b21 + b22)
    return out


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` largest scores stand; of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def own_label(anchors: np.ndarray, anchor_labels: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
    """Each anchor's best rows of its own label within a tile, whose ``ids`` ascend."""
    same, found = {label: np.flatnonzero(labels == label) for label in np.unique(anchor_labels)}, []
    for anchor, label, row in zip(anchors, anchor_labels, scores):
        at = same[label]
        at = at[ids[at] != anchor]
        at = at[largest(row[at], POSITIVES)]
        found.append((np.full(len(at), anchor), ids[at], row[at]))
    return _table(["anchor_id", "positive_id", "positive_score"], found)


def other_labels(anchors: np.ndarray, anchor_labels: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                 of: np.ndarray, positive_scores: np.ndarray) -> pd.DataFrame:
    """The best rows of other labels within a tile, for each anchor in ``of`` and the score of its positive."""
    others, found = {label: np.flatnonzero(labels != label) for label in np.unique(anchor_labels)}, []
    order = np.argsort(of, kind="stable")
    of, positive_scores = of[order], positive_scores[order]
    for anchor, label, row in zip(anchors, anchor_labels, scores):
        at = others[label]
        row = row[at]
        for positive in positive_scores[np.searchsorted(of, anchor):np.searchsorted(of, anchor, "right")]:
            within = np.flatnonzero((100 * row >= LEAST * positive) & (100 * row <= MOST * positive))
            within = within[largest(row[within], NEGATIVES)]
            n = len(within)
            found.append((np.full(n, anchor), np.full(n, positive), ids[at[within]], row[within]))
    return _table(["anchor_id", "positive_score", "negative_id", "negative_score"], found)


def _table(columns: list[str], parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts))))) if parts else pd.DataFrame(columns=columns, dtype=np.int64)
