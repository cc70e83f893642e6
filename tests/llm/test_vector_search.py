import math
import random

from pyspark.sql import functions as F

from tenurelens.llm.queries import nearest_vectors
from tenurelens.llm.vector_search import quantised, top_products


def expected(rows, every, k):
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(1024 * x) for x in v])
    for q in sorted(i for i in whole if i % every == 0):
        score = sorted((-sum(a * b for a, b in zip(whole[q][0], v, strict=False)), i) for i, vs in whole.items() if i != q for v in vs)
        yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(score[:k]))


def test_results_equal_all_products(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, nearest_vectors(spark, odd).collect())) == list(expected(rows, 100, 10))


def test_odd_vectors_and_ties(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [-5.0, 0.1]), (8, []), (None, [1.0, 1.0]), (10, [3.0, 3.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = frame.select("vec_id", quantised(F.col("embedding")).alias("vector"))
    got = top_products(vectors, vectors.where("vec_id % 10 = 0"), k=4)
    assert sorted(map(tuple, got.collect())) == list(expected(rows, 10, 4))
    assert top_products(vectors.limit(0), vectors.limit(0)).count() == 0


def test_results_carry_over_blocks_and_query_groups(spark, monkeypatch):
    monkeypatch.setattr("tenurelens.llm.vector_search.BLOCK_VECTORS", 8)
    monkeypatch.setattr("tenurelens.llm.vector_search.BROADCAST_BLOCKS", 2)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1 + i % 5) for _ in range(20)]) for i in range(150)] + [(500 + i, [0.5] * 20) for i in range(20)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2) \
        .select("vec_id", quantised(F.col("embedding")).alias("vector"))
    got = top_products(vectors, vectors.where("vec_id % 3 = 0"), k=3)
    assert sorted(map(tuple, got.collect())) == list(expected(rows, 3, 3))
