import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tenurelens.llm.components import connected_components
from tenurelens.llm.jaccard import Similarity, _near_sets, near_duplicates, set_pieces
from tenurelens.llm.words import hashed_words, word_bytes

from .texts import document_frame, odd_documents, prose

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def expected_components(rows, k, percent):
    sets = [(i, shingles(t, k)) for i, t in rows]
    top = list(range(len(sets)))

    def find(x):
        while top[x] != x:
            x = top[x]
        return x
    for a, (_, s) in enumerate(sets):
        for b in range(a):
            if s and 100 * len(s & sets[b][1]) >= percent * len(s | sets[b][1]):
                top[find(a)] = find(b)
    smallest = {}
    for x, (i, _) in enumerate(sets):
        if i is not None:
            smallest[find(x)] = min(smallest.get(find(x), i), i)
    return sorted(((i, len(s), smallest.get(find(x))) for x, (i, s) in enumerate(sets)), key=repr)


@pytest.mark.parametrize(("k", "percent"), [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, k, percent):
    rng, rows = random.Random(percent), odd_documents()
    for family in range(4):  # chains of copies, each with a few more changes, around the threshold
        words = prose(100 + family, rng.randrange(12, 260)).split(" ")
        for copy in range(30):
            words = list(words) if copy % 3 else prose(100 + family, len(words)).split(" ")
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"new{rng.random()}"
            rows.append((1000 * (family + 1) - copy, " ".join(words)))
    got = near_duplicates(document_frame(spark, rows), Similarity(k, percent)).collect()
    assert sorted(map(tuple, got), key=repr) == expected_components(rows, k, percent)


def test_large_clusters_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr("tenurelens.llm.jaccard.BLOCK_SETS", 8)
    rows = []
    for i in range(60):
        words = prose(5, 100).split(" ")
        words[i % 90 + 2] = f"new{i}"
        rows.append((i, " ".join(words)))
    got = near_duplicates(document_frame(spark, rows), Similarity(3, 90)).collect()
    assert sorted(map(tuple, got), key=repr) == expected_components(rows, 3, 90)


def test_texts_that_share_an_id_keep_their_links(spark):
    rows = []
    for i in range(40):
        for family in (7, 8):
            words = prose(family, 100).split(" ")
            words[i * 2] = f"new{i}"
            rows.append((i, " ".join(words)))
    got = near_duplicates(document_frame(spark, rows), Similarity(5, 80)).collect()
    assert sorted(map(tuple, got), key=repr) == expected_components(rows, 5, 80)
    with pytest.raises(ValueError):
        Similarity(5, 60)


def test_no_documents(spark):
    assert near_duplicates(document_frame(spark, [])).count() == 0


def test_components_of_chains_repeats_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (61, 50), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(50, 50), (60, 50), (61, 50)]


@pytest.mark.parametrize("percent", [67, 80, 90])
def test_linked_sets_share_enough_of_few_fingerprints(percent):
    likeness, random = Similarity(5, percent), np.random.default_rng(7)
    for size in (3, 10, 57, 400, 3000):
        for larger in {size, size * 100 // percent}:
            common = -(-percent * (size + larger) // (100 + percent))
            if common > size or common == larger:
                continue
            tokens = random.permutation(random.choice(1 << 40, size + larger - common, replace=False))
            sides = [np.sort(tokens[:size]), np.sort(tokens[size - common:])]
            known = [set(s[:likeness.fingerprints(len(s))[0]].tolist()) for s in sides]
            assert len(known[0] & known[1]) >= max(likeness.fingerprints(len(s))[1] for s in sides) > 0
            assert all(100 * len(k) <= 2 * (100 - percent) * len(s) + 200 for k, s in zip(known, sides, strict=True))


@pytest.mark.parametrize("percent", [67, 80, 90])
def test_linked_sets_share_enough_pieces(percent):
    likeness, random = Similarity(5, percent), np.random.default_rng(8)
    for size in [*range(3, 40), 57, 127, 128, 129, 400, 3000]:
        for larger in {size, size + 1, size * 100 // percent}:
            common = -(-percent * (size + larger) // (100 + percent))
            if common > size or common == larger:
                continue
            tokens = random.permutation(random.integers(0, 1 << 64, size + larger - common, np.uint64))
            ways = [[(needed, set(pieces.tolist())) for needed, pieces in set_pieces(np.sort(t), likeness)]
                    for t in (tokens[:size], tokens[size - common:])]
            for one, other in (ways, ways[::-1]):
                assert any(len(pieces & theirs) >= needed for needed, pieces in one for _, theirs in other)


def test_texts_made_of_common_phrases_are_not_candidates(spark):
    chooser = random.Random(3)
    phrases = [" ".join(f"w{chooser.randrange(10 ** 6)}" for _ in range(8)) for _ in range(300)]
    rows = [(i, " ".join(chooser.choices(phrases, k=40))) for i in range(400)]
    rows += [(1000 + i, f"{rows[i][1]} one more") for i in range(5)]
    near = _near_sets(document_frame(spark, rows).select("text"), 320 * len(rows), Similarity(3, 90))
    assert 10 <= near.count() <= 40


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([prose(i, 300) for i in range(20)] * 150)
    tracemalloc.start()
    try:
        words = sum(len(part.words) for part in hashed_words(texts, word_bytes("unspaced")))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert words == 20 * 150 * 300 and texts.nbytes > 4_000_000
    assert peak < 32_000_000
