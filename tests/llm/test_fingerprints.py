import random

import pytest
from pyspark.sql import functions as F

from tenurelens.llm.fingerprints import fingerprints, likeness, near_counts, near_fingerprints
from tenurelens.llm.queries import compared_fingerprints

from .texts import document_frame, odd_documents, prose


def bits(a, b):
    return (int(a, 16) ^ int(b, 16)).bit_count()


def flipped(print_, places):
    return f"{int(print_, 16) ^ sum(1 << p for p in places):032x}"


def test_equal_texts_agree_and_odd_rows_have_results(spark):
    rows = fingerprints(document_frame(spark), ("doc_id", "row")).collect()
    assert len(rows) == len(odd_documents())
    found = {}
    for r in rows:
        assert len(r.fingerprint) == 32
        found.setdefault(r.doc_id, set()).add(r.fingerprint)
    assert found[1] == found[10] != found[2]
    assert found[4] == found[5] == found[6] == {"0" * 32}
    assert found[8] == found[12] != found[7]


def test_votes_are_weighted_by_length(spark):
    # One long pair outweighs two short ones, so the text has that pair's bits.
    long, short = "abcdefghij klmnopqrst", "a b"
    docs = spark.createDataFrame([(1, f"{long}"), (2, f"{long} {short}")], "doc_id long, text string")
    pair = docs.limit(1).select(F.xxhash64(*[F.lit(w) for w in long.split()]).alias("h"), F.xxhash64(F.lit(1), "h").alias("h1")).first()
    last = docs.limit(1).select(F.xxhash64(F.lit("klmnopqrst")).alias("h"), F.xxhash64(F.lit(1), "h").alias("h1")).first()
    first = fingerprints(docs).where("doc_id = 1").first().fingerprint
    assert first == "".join(f"{x % 2 ** 64:016x}" for x in pair)  # 20 characters against 10
    assert last.h != pair.h


def test_edited_texts_stay_closer_than_others(spark):
    rows = [(i, prose(i, 150), " ".join([*prose(i, 150).split()[:100], *prose(i + 1, 150).split()[:50]]), i % 60 + 1) for i in range(1, 61)]
    got = compared_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_id long")).collect()
    assert len(got) == 60
    assert all(r.near_edited > r.near_next for r in got)
    assert sum(r.near_edited for r in got) / 60 > 0.35 > 0.15 > sum(r.near_next for r in got) / 60


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_search_equals_comparing_all_pairs(spark, radius):
    rng = random.Random(radius)
    prints = {f"{rng.getrandbits(128):032x}" for _ in range(40)}
    for p in sorted(prints)[:20]:
        prints |= {flipped(p, rng.sample(range(128), k)) for k in (1, 2, 3, 4, 5, 6)}
    table = spark.createDataFrame([(p, i) for i, p in enumerate(sorted(prints))], "fingerprint string, n int")
    got = sorted((r.query, r.fingerprint, r.difference) for r in near_fingerprints(table, table, radius).collect())
    assert got == sorted((a, b, bits(a, b)) for a in prints for b in prints if a != b and bits(a, b) <= radius)


def test_near_counts_include_copies(spark):
    one = f"{random.Random(1).getrandbits(128):032x}"
    rows = [(1, one), (2, one), (3, flipped(one, [5, 90])), (4, flipped(one, [5, 90, 91, 92])), (5, flipped(one, range(0, 128, 2)))]
    got = near_counts(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert {r.doc_id: r.n_near for r in got} == {1: 2, 2: 2, 3: 3, 4: 1, 5: 0}


def test_likeness_counts_agreement_beyond_chance(spark):
    rows = [("0" * 32, "0" * 32), ("0" * 32, "f" * 32), ("0" * 32, "f" * 8 + "0" * 24)]
    got = spark.createDataFrame(rows, "a string, b string").select(likeness(F.col("a"), F.col("b"))).collect()
    assert [r[0] for r in got] == [1.0, 0.0, 0.5]
