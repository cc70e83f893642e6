"""Repeatable folds and bounded samples of labelled texts, for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.llm.working import stored

def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def sampled_texts(documents: DataFrame, labels: DataFrame, classes: list, per_class: int, chars_per_class: int) -> DataFrame:
    """Texts of each class, chosen by a hash of the document id: doc_id, label and text.

    `labels` has doc_id and label.  A class gets up to `per_class` texts, and no further
    one once they hold `chars_per_class` characters.  Texts are taken whole, and every
    class with a text that isn't empty has at least one.
    """
    sizes = documents.select("doc_id", F.length("text").cast("long").alias("size")).where("size > 0")
    labelled = stored(labels.where(F.col("label").isin(classes)).select("doc_id", "label").join(sizes, "doc_id"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = labelled.limit(0)
    for value in classes:
        chosen = chosen.unionByName(labelled.where(F.col("label") == value).orderBy(*order).limit(per_class))
    before = F.sum("size").over(Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    kept = chosen.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < chars_per_class).select("doc_id", "label").distinct()
    # At most len(classes) * per_class ids are sent to the text scan.
    return documents.select("doc_id", "text").where("length(text) > 0").join(F.broadcast(kept), "doc_id").select("doc_id", "label", "text")
