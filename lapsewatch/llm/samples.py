"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.ranking import first_of_each


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Text and label of at most ``rows`` documents for each label.

    ``labels`` has ``doc_id`` and ``label``; rows where either is null are left
    out.  The documents are those with the smallest hashes of their number, so
    every run finds the same.  The texts are found by a broadcast of the chosen
    numbers, whose count ``rows`` and the labels bound.
    """
    known = labels.filter("doc_id is not null and label is not null").select("doc_id", "label")
    chosen = first_of_each(known, "label", [F.xxhash64("doc_id"), "doc_id"], rows).drop("rank")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
