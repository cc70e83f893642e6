import hashlib
import math
import random

import numpy as np

from tenurelens.llm.vector_codes import CellMemory, compress_vectors


def expected(rows, parts=16, entries=64, rounds=2):
    """vec_id -> (code, error, label_error, codebooks digest), one vector at a time."""
    kept = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))[0]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, (v, _) in kept.items()}
    books = [[cut[i][p] for i in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            taken = [[] for _ in books[p]]
            for v in cut.values():
                taken[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(t) for c in zip(*t, strict=True)] if t else e for t, e in zip(taken, books[p], strict=True)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    best = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    error = {i: sum(d for d, _ in b) for i, b in best.items()}
    return {i: ("".join(f"{n:02x}" for _, n in b), error[i], sum(error[j] for j in kept if kept[j][1] == kept[i][1]), digest)
            for i, b in best.items()}


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1.0) for r in rows], "vec_id long, embedding array<float>, label int, code string, error double")


def got(df):
    rows = df.collect()
    return {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in rows}


def test_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-64, 64) / 128 for _ in range(32)], rng.choice([1, 2, None])) for i in range(3, 300)]
    rows += [(i + 500, v, label) for i, v, label in rows[:40]]
    rows += [(1, None, 1), (2, [0.5] * 31 + [None], 1), (0, [float("nan")] * 32, 1), (900, [float("inf")] * 32, None), (901, [], 2)]
    assert got(compress_vectors(frame(spark, rows))) == expected(rows)


def test_stored_vectors(spark, sf):
    stored = spark.read.parquet(f"{sf}/embeddings.parquet")
    assert got(compress_vectors(stored)) == expected([tuple(r) for r in stored.select("vec_id", "embedding", "label").collect()])


def test_few_repeated_uneven_and_no_vectors(spark):
    one = (7, [0.25] * 10, None)
    rows = compress_vectors(frame(spark, [one, one, (8, [1.0] * 9, None)]), parts=4).collect()
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in rows] == [(7, "00000000", 0, 0)] * 2
    assert compress_vectors(frame(spark, [(1, None, 2)])).count() == 0


def test_remembered_cells_change_no_result():
    rng = np.random.default_rng(3)
    entries = rng.integers(-300, 300, (64, 4))
    memory = CellMemory(entries)
    for spread in (30, 400, 100_000):
        rows = rng.integers(-spread, spread, (20_000, 4))
        distances = ((rows[:, None, :] - entries) ** 2).sum(axis=2)
        number, distance = memory.nearest(rows)
        assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()
