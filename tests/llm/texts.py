"""Small document tables for these tests; all texts in them are made up."""

from __future__ import annotations

import random

WORDS = "the of river stone cloud Paper green 7 seven élan maße walk-ing under; lamp (old) moves".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def odd_documents() -> list[tuple]:
    """Nulls, empty and blank texts, one very long text, repeated rows and near copies."""
    base = prose(1, 120)
    near = base.replace(base.split(" ")[60], "changed", 1)
    return [(1, base), (2, near), (3, base.upper()), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "one two"),
            (9, prose(2, 30_000)), (10, base), (10, base), (11, prose(3, 80)), (12, "One  two"), (13, "x" * 4_000),
            (14, prose(1, 60)), (None, prose(4, 20))]


def document_frame(spark, rows=None):
    """Documents with extra columns whose names the operators also use inside."""
    rows = [(*r, "en", i) for i, r in enumerate(odd_documents() if rows is None else rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, kind string, row int")
