"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a quarter of them, by the checksum of the id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def taught(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label): all labelled documents of both classes, none held out."""
    known = labels.filter(F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label"))
    return known.filter(F.col("label").isin(0, 1))


def lessons(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """(doc_id, label): up to ``per_class`` labelled documents of each class, none held out.

    Which ones depends on their ids alone.  Rows without an id or a label teach nothing.
    """
    known = taught(labels, label)
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return chosen[0].union(chosen[1])
