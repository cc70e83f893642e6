"""How text filters interact: what each removes in every order they could run in.

Every document gets one failure flag per filter.  A part's documents then fit into a
contingency tensor with two cells, pass and fail, along the axis of each filter.  What a
filter removes at some step is a contraction of that tensor: earlier filters select
`pass`, this one `fail`, and later ones both cells.  So all orders are evaluated from a
few counts per part, and documents are read once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

TEXT_FILTERS = ("A", "B", "C", "D", "E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
MARKS = "[#$%&*|]"


def _flagged(documents: DataFrame, part: str) -> DataFrame:
    """doc_id, part, the failure mask of the filters on single texts and a 128-bit key of the text."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    # As an array's only element the words are split once for both counts.
    counts = F.get(F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("words"), F.size(F.array_distinct(w)).cast("long").alias("distinct"))), F.lit(0))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    rows = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), counts.alias("counts"),
        (100 * capitals.cast("long") > MAX_CAPITALS_PERCENT * F.length(text)).alias("loud"), text.rlike(MARKS).alias("marked"),
        F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2"))
    few = F.col("counts.words") < MIN_WORDS
    repetitive = 100 * F.col("counts.distinct") < MIN_DISTINCT_PERCENT * F.col("counts.words")
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate((few, repetitive, F.col("loud"), F.col("marked")))), F.lit(0))
    return rows.select("doc_id", "part", mask.alias("mask"), "key1", "key2")


def failure_counts(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents per part and failure mask: part, mask, n, good, toxic.

    Bit i of `mask` is set when the i-th of TEXT_FILTERS fails.  A: fewer than 200 words.
    B: under half of the words are distinct.  C: more than 3 % of the characters are
    capitals A-Z.  D: one of `#$%&*|` occurs.  E: a row with a smaller doc_id has the same
    text, in any part; of repeated rows one counts as the first, and rows without an id
    come after all others.  Words are runs without white space and compare exactly.

    A null text is an empty one and a null part the part "".  `good` and `toxic` count the
    documents that `labels` marks with quality 1 and toxic 1.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = _flagged(documents, part).join(marks, "doc_id", "left")
    # Copies of one text shrink to a row per part and label before the texts are compared.
    kinds = rows.withColumn("good", F.coalesce("good", F.lit(False))).withColumn("toxic", F.coalesce("toxic", F.lit(False))) \
        .groupBy("key1", "key2", "part", "mask", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    same = Window.partitionBy("key1", "key2").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")
    firsts = kinds.withColumn("originals", (F.row_number().over(same) == 1).cast("long"))
    copies = 1 << TEXT_FILTERS.index("E")
    split = F.explode(F.array(F.struct(F.col("mask").alias("mask"), F.col("originals").alias("n")),
                              F.struct((F.col("mask") + copies).alias("mask"), (F.col("n") - F.col("originals")).alias("n"))))
    return firsts.select("part", "good", "toxic", split.alias("s")).where("s.n > 0").groupBy("part", "s.mask").agg(
        F.sum("s.n").alias("n"), F.sum(F.when(F.col("good"), F.col("s.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("s.n")).otherwise(0)).alias("toxic"))


def contract(tensors: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of tensor cells, one per tensor and row of `choices`.

    `choices[r, i]` weighs the two cells along the axis of filter i: PASS, FAIL or ALL.
    """
    axes = ascii_lowercase[:choices.shape[1]]
    return np.einsum(f"y{axes},{','.join('z' + a for a in axes)}->yz", tensors, *np.moveaxis(choices, 1, 0), optimize="greedy")


def _steps(filters: int) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Filter orders, the filter of each (order, step) and the cells that each measure selects there."""
    orders = np.array(list(permutations(range(filters))))
    place = np.argsort(orders, axis=1)  # when each filter runs
    own = orders.ravel()
    step = np.tile(np.arange(filters), len(orders))[:, None]
    when = np.repeat(place, filters, axis=0)
    choose = {
        "kept": np.where((when <= step)[..., None], PASS, ALL),
        "removed": np.where((when < step)[..., None], PASS, np.where((when == step)[..., None], FAIL, ALL)),
        "failing": np.where((when == step)[..., None], FAIL, ALL),
        "unique_fails": np.where((when == step)[..., None], FAIL, PASS)}
    return orders, own, choose


def audit_orders(counts: DataFrame, filters: Sequence[str] = TEXT_FILTERS) -> DataFrame:
    """What every filter does at every step of every order, per part.

    `counts` is as from `failure_counts`, with one mask bit per name in `filters`.  One
    row per part, filter_order (the names in the order they run) and step from 1: kept
    after the step, removed by it, redundant (failing, but removed earlier), unique_fails
    (failing this filter only), good_lost and toxic_lost (labelled documents among the
    removed) and shapley (what the filter removes, summed over all orders).  Combinations
    that no document has count 0, and without documents there are no rows.
    """
    size = len(filters)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders, own, choose = _steps(size)
        labels = pa.array(["".join(filters[i] for i in o) for o in orders for _ in o])
        steps = pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)))
        for batch in batches:
            for at in range(len(batch)):
                cells = batch.column("cells")[at].as_py()
                tensors = np.zeros((3, 1 << size), np.int64)
                for c in cells:
                    tensors[:, c["mask"]] = c["n"], c["good"], c["toxic"]
                # Bit 0 varies fastest, so the axes come out last filter first.
                tensors = tensors.reshape(3, *[2] * size).transpose(0, *range(size, 0, -1))
                removed, good, toxic = contract(tensors, choose["removed"])
                found = {"removed": removed, "good_lost": good, "toxic_lost": toxic, **{
                    k: contract(tensors[:1], choose[k])[0] for k in ("kept", "unique_fails")}}
                found["redundant"] = contract(tensors[:1], choose["failing"])[0] - removed
                found["shapley"] = np.array([removed[own == f].sum() for f in range(size)])[own]
                part = pa.array([batch.column("part")[at].as_py()] * len(own))
                yield pa.RecordBatch.from_arrays([part, labels, steps, *[pa.array(found[n]) for n in names]],
                                                 names=["part", "filter_order", "step", *names])
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return tensors.mapInArrow(run, "part string, filter_order string, step int, " + ", ".join(f"{n} long" for n in names))
