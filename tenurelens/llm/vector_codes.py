"""Vectors as short codes: the nearest codebook entry of each part of a vector.

A vector of whole numbers is cut into parts, and each part is replaced by the number of
the nearest entry in that part's codebook.  Most of a codebook can't be nearest to
anything in a small box: an entry drops out if another one's farthest point of the box is
nearer than its own nearest point.  So parts are hashed by the coarse grid cell that they
lie in, the entries left for a cell are remembered, and only those are compared exactly.
Cells that share a slot of the memory are told apart by their coordinates, so results
don't depend on it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.functions.joins import checked_broadcast
from tenurelens.llm.words import mix
from tenurelens.llm.working import stored

# Remembered cells per part, as a power of two.
SLOT_BITS = 13
# Vectors compared at once; bounds a task's memory.
SLICE_VECTORS = 8192
# Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 26


@dataclass(frozen=True)
class Codebooks:
    """Entries per part: an array of parts x entries x components."""

    entries: np.ndarray
    dimensions: int

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


class CellMemory:
    """The nearest entries of one codebook for rows of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # About half the entries' spread: cells recur, and few entries remain in each.
        self.shift = max(int(np.log2(max(float(entries.std()), 1.0))) - 1, 0)
        self.salt = mix(np.arange(1, entries.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        self.cells = np.zeros((1 << SLOT_BITS, entries.shape[1]), np.int64)
        self.known = np.zeros(1 << SLOT_BITS, bool)
        self.sizes = np.zeros(1 << SLOT_BITS, np.int64)
        self.left = np.zeros((1 << SLOT_BITS, len(entries)), np.int16)

    def _undominated(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many entries may be nearest in each cell, and a row that starts with them in order."""
        low = (cells << self.shift)[:, None, :]
        below, above = self.entries - low, low + ((1 << self.shift) - 1) - self.entries
        nearest = (np.minimum(np.minimum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        out = nearest > farthest.min(axis=1)[:, None]
        return (~out).sum(axis=1), np.argsort(out, axis=1, kind="stable").astype(np.int16)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry; ties go to the lower number."""
        cells = rows >> self.shift
        slot = (mix((cells.astype(np.uint64) * self.salt).sum(axis=1)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        fresh = slot[~self._holds(slot, cells)]
        if len(fresh):
            slots, at = np.unique(fresh, return_index=True)
            own = cells[~self._holds(slot, cells)][at]
            self.sizes[slots], self.left[slots] = self._undominated(own)
            self.cells[slots], self.known[slots] = own, True
        held = self._holds(slot, cells)
        # A cell whose slot another one took meanwhile is compared with every entry.
        sizes = np.where(held, self.sizes[slot], len(self.entries))
        starts = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(rows)), sizes)
        place = np.arange(len(row)) - starts[row]
        entry = np.where(held[row], self.left[slot[row], place], place)
        distance = ((rows[row] - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(distance, starts)
        first = np.flatnonzero(distance == best[row])
        return entry[first[np.searchsorted(first, starts)]], best

    def _holds(self, slot: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return self.known[slot] & (self.cells[slot] == cells).all(axis=1)


def whole_vectors(column: pa.Array, scale: int, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the usable vectors of an Arrow list column, and floor(scale * x) of their components.

    Usable vectors hold finite numbers only and have `dimensions` components, or as many
    as the first usable one.
    """
    column = column.cast(pa.list_(pa.float64()))
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten()
    finite = np.isfinite(values.to_numpy(zero_copy_only=False)) & values.is_valid().to_numpy(zero_copy_only=False)
    bad = np.concatenate(([0], np.cumsum(~finite)))
    ends = np.cumsum(sizes)
    usable = (sizes > 0) & (bad[ends] == bad[ends - sizes])
    if dimensions is None:
        dimensions = int(sizes[usable][0]) if usable.any() else 0
    usable &= sizes == dimensions
    whole = np.floor(values.to_numpy(zero_copy_only=False)[np.repeat(usable, sizes)] * scale)
    return np.flatnonzero(usable), np.clip(whole, -LARGEST, LARGEST).astype(np.int64).reshape(int(usable.sum()), dimensions)


def _parted(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as parts x vectors x components; the last part is filled up with zeros."""
    width = -(-vectors.shape[1] // parts)
    filled = np.pad(vectors, ((0, 0), (0, width * parts - vectors.shape[1])))
    return filled.reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _assigner(books: Codebooks, scale: int) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """A function that gives positions, parts, codes and distances for an Arrow column, in slices."""
    memories = [CellMemory(e) for e in books.entries]

    def assigned(column: pa.Array):
        for at in range(0, len(column), SLICE_VECTORS):
            rows, vectors = whole_vectors(column.slice(at, SLICE_VECTORS), scale, books.dimensions)
            if len(rows):
                parts = _parted(vectors, len(memories))
                found = [m.nearest(p) for m, p in zip(memories, parts, strict=True)]
                yield rows + at, parts, np.stack([c for c, _ in found]), np.stack([d for _, d in found])
    return assigned


def _moved(vectors: DataFrame, books: Codebooks, scale: int) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts they are nearest to."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned = _assigner(books, scale)
        sums = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            for _, values, codes, _ in assigned(batch.column("embedding")):
                counted = np.concatenate([values, np.ones((*codes.shape, 1), np.int64)], axis=2)
                np.add.at(sums, (codes + np.arange(parts)[:, None] * entries).ravel(), counted.reshape(-1, width + 1))
        place = np.flatnonzero(sums.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "total"])
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in vectors.select("embedding").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return Codebooks(np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books.entries), books.dimensions)


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> Codebooks | None:
    """Codebooks that start as the vectors with the smallest ids and move `rounds` times.

    `vectors` has vec_id and embedding.  In each round every part of every vector goes to
    its nearest entry, and each entry that got any moves to their mean, rounded down.
    With fewer vectors than `entries` the codebooks are smaller; without a usable vector
    there are none.
    """
    usable = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> coalesce(abs(x) < double('infinity') and not isnan(x), false))"
    start = vectors.where(usable).select("vec_id", "embedding").orderBy("vec_id", "embedding")
    rows = [r["embedding"] for r in start.limit(entries).collect()]
    if not rows:
        return None
    dimensions = len(rows[0])
    whole = whole_vectors(pa.array([r for r in rows if len(r) == dimensions], pa.list_(pa.float64())), scale)[1]
    books = Codebooks(_parted(whole, parts), dimensions)
    for _ in range(rounds):
        books = _moved(vectors, books, scale)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, scale: int = 256) -> DataFrame:
    """vec_id, label, code and error of every usable row of `vectors` (vec_id, embedding, label).

    `code` has two hex digits for each part's nearest entry, and `error` is the sum of the
    squared distances.  Rows without a vector, with a missing or non-finite component or
    with another number of components than the codebooks are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigned = _assigner(books, scale)
        for batch in batches:
            for rows, _, codes, distances in assigned(batch.column("embedding")):
                text, size = codes.T.astype(np.uint8).tobytes().hex(), 2 * len(codes)
                took = pa.array(rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(took), batch.column("label").take(took),
                    pa.array([text[i:i + size] for i in range(0, len(text), size)]), pa.array(distances.sum(axis=0))],
                    names=["vec_id", "label", "code", "error"])
    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, f"vec_id long, label {kind}, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of all usable vectors, from codebooks fitted on them.

    Columns are those of `encode_vectors`, label_error (the error summed over the rows of
    the same label, nulls together) and codebooks_sha256.  Repeated rows are rows of their
    own.  Without a usable vector there are no rows.
    """
    if not 0 < entries <= 256:
        raise ValueError("codes have two hex digits a part, for 1 to 256 entries")
    books = fit_codebooks(vectors, parts, entries, rounds, scale)
    if books is None:
        books = Codebooks(np.zeros((parts, 1, 1), np.int64), 0)
    codes = stored(encode_vectors(vectors, books, scale))
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(checked_broadcast(sums), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
