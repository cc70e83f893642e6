"""Benchmark passages in documents, found by winnowed fingerprints.

Texts become word sequences.  Of every window of WINDOW words the smallest hash
over GRAM consecutive words is kept, with its position.  Equal windows keep the
same place, so a document and a benchmark item that share a window share a
fingerprint, while most positions are never stored.  Fingerprints are joined, and
each hit is extended to the full windows around it, which must agree.

Only document fingerprints that can match leave the text scan: a bit table of fixed
size holds the benchmark's hashes.  A fuller table lets more rows pass and changes
no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.words import hashed_words, sequence_hashes, word_bytes

WINDOW = 10
GRAM = 5
# Size of the bit table, as a power of two: 22 takes half a megabyte.
TABLE_BITS = 22

_PRINT_SCHEMA = "span int, print long, start int, windows array<long>"


def _keeps(hashes: np.ndarray, windows: int) -> np.ndarray:
    """For each window start, the position of its smallest hash, the last one of equals."""
    steps = WINDOW - GRAM + 1
    best = hashes[:windows].copy()
    at = np.arange(windows)
    for i in range(1, steps):
        other = hashes[i:windows + i]
        lower = other <= best
        best[lower] = other[lower]
        at[lower] = np.flatnonzero(lower) + i
    return at


def _fingerprints(column: pa.Array, short: list[int], table: np.ndarray | None, absent: int):
    """Per slice of rows: first row, words per row, and columns row, span, print, start, windows.

    `short` lists the lengths of items with fewer words than a window; runs of that
    many words are fingerprints of their own.  With `short` None every text shorter
    than a window is one.  `absent` stands for windows that a text has no room for.
    """
    steps = WINDOW - GRAM + 1
    for part in hashed_words(column, word_bytes("letters")):
        words, first = part.words, part.first
        sizes = np.diff(first)
        row_of = np.repeat(np.arange(len(sizes)), sizes)
        left = np.repeat(first[1:], sizes) - np.arange(len(words))  # words from here to the text's end
        found = []
        if len(words) >= WINDOW:
            full = sequence_hashes(words, WINDOW)
            grams = sequence_hashes(words, GRAM)
            fits = left[:len(full)] >= WINDOW
            at = np.unique(_keeps(grams, len(full))[fits])
            if table is not None:
                at = at[table[grams[at] >> np.uint64(64 - TABLE_BITS)]]
            starts = at[:, None] - np.arange(steps)[None, :]
            inside = (starts >= first[row_of[at]][:, None]) & (starts < len(full))
            starts = np.clip(starts, 0, len(full) - 1)
            inside &= fits[starts]
            around = np.where(inside, full[starts].view(np.int64), absent)
            found.append((row_of[at], np.full(len(at), WINDOW), grams[at], at - first[row_of[at]], around))
        lengths = range(1, WINDOW) if short is None else short
        for length in lengths:
            runs = sequence_hashes(words, length)
            ok = left[:len(runs)] >= length
            if short is None:
                ok &= (sizes == length)[row_of[:len(runs)]]
            elif table is not None:
                ok &= table[runs >> np.uint64(64 - TABLE_BITS)]
            at = np.flatnonzero(ok)
            found.append((row_of[at], np.full(len(at), length), runs[at], at - first[row_of[at]], runs[at].view(np.int64)[:, None]))
        yield part.start, sizes, found


def _lists(found: list) -> list[pa.Array]:
    around = [a for x in found for a in (x[4].ravel(),)]
    widths = np.concatenate([np.full(len(x[0]), x[4].shape[1]) for x in found])
    return [pa.array(np.concatenate([x[1] for x in found]), pa.int32()),
            pa.array(np.concatenate([x[2] for x in found]).view(np.int64)),
            pa.array(np.concatenate([x[3] for x in found]), pa.int32()),
            pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(widths))).astype(np.int32), np.concatenate(around))]


def benchmark_fingerprints(benchmark: DataFrame) -> DataFrame:
    """item_id, span, print, start and windows of every item with words; an item may have many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, found in _fingerprints(batch.column("text"), None, None, 1):
                if found:
                    rows = np.concatenate([x[0] for x in found]) + start
                    yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(rows)), *_lists(found)],
                                                     names=["item_id", "span", "print", "start", "windows"])
    return benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text") \
        .where("item_id is not null and text is not null").mapInArrow(run, f"item_id string, {_PRINT_SCHEMA}")


def contamination(documents: DataFrame, benchmark: DataFrame, short_items: bool = True) -> DataFrame:
    """How much of each document repeats benchmark items.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
    A word is hit when it lies in a run of ten words that an item also has, or in a
    copy of an item that has fewer than ten, unless `short_items` is false.  Items without words, text or id match
    nothing; items of one id count once.

    Returns one row per input row: doc_id, n_words, n_hit, items (sorted ids) and
    contaminated.  A null text has no words.
    """
    items = benchmark_fingerprints(benchmark)
    if not short_items:
        items = items.where(F.col("span") == WINDOW)
    slots = items.select("span", F.shiftrightunsigned("print", 64 - TABLE_BITS).alias("slot")).distinct().toPandas()
    table = np.zeros(1 << TABLE_BITS, bool)
    table[slots["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(table)
    short = sorted(int(n) for n in set(slots["span"]) if n < WINDOW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for start, sizes, found in _fingerprints(batch.column("text"), short, known, 0):
                # A row of its own carries each document's word count; its span matches no item.
                own = np.arange(len(sizes))
                found.insert(0, (own, np.zeros(len(own), int), own.astype(np.uint64), own * 0, np.zeros((len(own), 0), np.int64)))
                rows = pa.array(np.concatenate([x[0] for x in found]) + start)
                count = np.concatenate([sizes, np.zeros(len(rows) - len(sizes), int)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(rows), batch.column("doc_id").take(rows), pa.array(count), *_lists(found)],
                    names=["row", "doc_id", "n_words", "span", "print", "start", "windows"])
    prints = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text") \
        .mapInArrow(run, f"row long, doc_id long, n_words long, {_PRINT_SCHEMA}")
    theirs = items.select("item_id", "span", "print", F.col("windows").alias("item_windows")).distinct()
    same = F.filter(F.sequence(F.lit(0), F.size("windows") - 1),
                    lambda i: F.get("windows", i) == F.get("item_windows", i))
    hits = prints.join(theirs, ["span", "print"], "left").select(
        "row", "doc_id", "n_words", "item_id", F.when(F.col("item_id").isNotNull(), F.transform(same, lambda i: F.struct(
            (F.col("start") - i).alias("start"), (F.col("start") - i + F.col("span")).alias("end")))).alias("hit"))
    found = hits.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("hit")))).alias("hit"),
        F.array_sort(F.collect_set(F.when(F.size("hit") > 0, F.col("item_id")))).alias("items"))
    covered = F.aggregate("hit", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")), lambda acc, h: F.struct(
        F.greatest(acc["end"], h["end"]).alias("end"),
        (acc["n"] + F.greatest(h["end"] - F.greatest(acc["end"], h["start"]), F.lit(0))).alias("n")), lambda acc: acc["n"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), "items").withColumn("contaminated", F.col("n_hit") > 0)


def contamination_digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of the item ids in place of their list."""
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
