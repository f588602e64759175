"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, where=None) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (int) of at most ``max_rows``
    labelled documents, chosen evenly by a hash of the document id.

    ``where`` is a column expression over ``labels`` that keeps rows out of
    the sample. Labels other than 0 and 1, and rows without an id, are left
    out. The chosen ids are at most ``max_rows``, so broadcasting them to the
    scan of the documents is safe at any size.
    """
    chosen = labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    if where is not None:
        chosen = chosen.where(where)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
