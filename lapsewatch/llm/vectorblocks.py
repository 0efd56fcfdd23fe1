"""Blocks of embedding vectors, packed so that tasks multiply whole matrices."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & fine, F.lit(False))


def packed_blocks(vectors: DataFrame, rows: int, extra: str | None = None) -> tuple[DataFrame, int]:
    """Pack ``id`` and ``vector`` into blocks of about ``rows`` rows, and tell how many blocks there are.

    Each block is one row: its number in ``block``, the ``ids``, the ``matrix``
    as 64-bit floats, and the bigint column named by ``extra``, if any, in
    ``more``.  Ids ascend within a block.  Vectors of another length than the
    block's longest are filled up with zeros, and the lengths kept in ``sizes``.
    """
    count = max(1, math.ceil(vectors.count() / rows))

    def pack(of: pd.DataFrame) -> pd.DataFrame:
        of = of.sort_values("id")
        sizes = of["vector"].map(len).to_numpy(np.int64)
        matrix = np.zeros((len(of), sizes.max()))
        for i, v in enumerate(of["vector"]):
            matrix[i, :len(v)] = v
        more = of["more"].to_numpy(np.int64).tobytes()
        return pd.DataFrame({"block": [of["block"].iloc[0]], "ids": [of["id"].to_numpy(np.int64).tobytes()], "sizes": [sizes.tobytes()],
                             "matrix": [matrix.tobytes()], "more": [more]})

    rows_of = vectors.select(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block"), "id", F.col("vector").cast("array<double>").alias("vector"),
                             (F.col(extra) if extra else F.lit(0)).cast("bigint").alias("more"))
    return rows_of.groupBy("block").applyInPandas(pack, "block int, ids binary, sizes binary, matrix binary, more binary"), count


def unpack(ids: bytes, sizes: bytes, matrix: bytes, more: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, lengths, matrix and the extra column of a block."""
    numbers = np.frombuffer(ids, np.int64)
    return numbers, np.frombuffer(sizes, np.int64), np.frombuffer(matrix, np.float64).reshape(len(numbers), -1), np.frombuffer(more, np.int64)
