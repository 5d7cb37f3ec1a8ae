"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out of training.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels no classifier may learn from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> list[tuple[str, int]]:
    """Up to ``per_class`` whole texts of each class outside the held-out fold, in a fixed random order.

    ``docs`` has ``doc_id`` and ``text``.  Only the chosen ids meet the texts,
    so the sample costs one pass over them.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    rows = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("text is not null").select(
        "text", "label", order.alias("order"), "doc_id").toLocalIterator()
    ordered = sorted((row["order"], row["doc_id"], row["text"], row["label"]) for row in rows)
    return [(text, value) for _, _, text, value in ordered]
