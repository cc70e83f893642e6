"""Exact word-shingle Jaccard join with a token-group matrix.

Documents become sets of hashed shingles.  Identical sets collapse to one
before anything is compared.  Every set is cut into pieces by ranges of hash values,
more pieces than two similar sets have differences, so that several pieces of such sets
are equal.  Sets with too few pieces in common with others drop out.  A piece holds a
few shingles from all over a text, so neither common phrases nor a passage that many
documents share make it equal, however many documents there are.

The fingerprints of the sets that stay are their smallest shingle hashes.  Two similar
sets have several of them in common too, because their differences are too few to push
all others out.  Sets that share fingerprints form clusters that hold every possible pair.

Most sets of a large cluster are copies of one text, so each set is first compared
with the most central set it shares fingerprints with.  That joins nearly all of
them at a cost in proportion to their number.  Only sets that may still link two
groups not yet joined are compared with each other, in blocks; pairs of blocks are
separate tasks, and each returns links that span what it found, not all pairs.

Inside a task, similar sets form small groups.  A token-group matrix holds the
union of each group's shingles.  A set's overlap with a union bounds its overlap
with every member, so only groups that could hold a partner are opened and
compared member by member.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions.joins import checked_broadcast
from tenurelens.llm.components import connected_components
from tenurelens.llm.words import hashed_words, mix, sequence_hashes, word_bytes
from tenurelens.llm.working import settled, stored

# Sets and shingles in one block of a cluster, on average; a task holds two blocks at most.
BLOCK_SETS = 512
BLOCK_SHINGLES = 2_000_000
# Sets in one column group of the token-group matrix.
GROUP_SETS = 16
# Pieces that are sorted at once, on average, and how one of them travels; a negative `needed` marks a shared one.
BUCKET_PIECES = 500_000
ENTRY = np.dtype([("set_key", "<i8"), ("piece", "<u4"), ("needed", "<i2")])
# Candidate ids are broadcast to the text scan up to this many rows (16 bytes each).
BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of `words` words; sets link when 100 * |A and B| >= percent * |A or B|."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 67 <= self.percent <= 100:
            raise ValueError("texts are compared by one word or more, at 67 to 100 percent")

    def most_differences(self, total: int) -> int:
        """How many shingles two linked sets may differ by, given their sizes' sum."""
        return total * (100 - self.percent) // (100 + self.percent)

    def fingerprints(self, size: int) -> tuple[int, int]:
        """How many of its smallest hashes a set of this size is known by, and how many of them a linked set must share.

        A linked set has at least `percent` % of the hashes, so the first common one is
        among as many as may be missing and one more.  Each further fingerprint makes
        one more common hash certain.  Their number grows with the size, so a larger
        set can only rely on those that its smallest partner has.
        """
        if self.most_differences(2 * size + 1) < 1:
            return 0, 0
        common = -(-size * self.percent // 100)
        return size - common + self._certain(size), self._certain(common)

    def _certain(self, size: int) -> int:
        return 1 + size * (100 - self.percent) // 200

    def cuts(self, size: int) -> list[tuple[int, int]]:
        """Into how many pieces a set of this size is cut, and how many of them a linked set must share.

        Both sets of a pair are cut as the larger one demands, whose size counts as the next
        power of two.  A set whose partners may lie on both sides of one is cut in two ways.
        Each difference spoils one piece at most.
        """
        if self.most_differences(2 * size + 1) < 1:
            return []
        largest = size * 100 // self.percent
        tops = [1 << bits for bits in range((size - 1).bit_length(), (largest - 1).bit_length() + 1)]
        pieces = [2 + 5 * self.most_differences(2 * top) // 4 for top in tops]
        return [(n, n - self.most_differences(size + min(top, largest))) for n, top in zip(pieces, tops, strict=True)]


def _document_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    inside = word_bytes("unspaced")
    for part in hashed_words(column, inside):
        shingles = sequence_hashes(part.words, length)
        for a, b in zip(part.first[:-1].tolist(), part.first[1:].tolist(), strict=True):
            if b - a >= length:
                yield np.unique(shingles[a:b - length + 1])
            else:
                yield sequence_hashes(part.words[a:b], b - a) if b > a else shingles[:0]


def _set_key(tokens: np.ndarray) -> int | None:
    """One number for a set's content; None for an empty set."""
    total = tokens.sum(dtype=np.uint64) + np.uint64(len(tokens))
    return int(mix(np.array([total])).view(np.int64)[0]) if len(tokens) else None


def _set_rows(length: int):
    """The size and key of each text's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(t), _set_key(t)) for t in _document_sets(batch.column("text"), length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([x[i] for x in found], pa.int64()) for i in (0, 1))],
                                             names=["doc_id", "n_shingles", "set_key"])
    return run


def set_pieces(tokens: np.ndarray, similarity: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """For each way to cut a set: how many pieces a linked set must share, and the hashes of those that are not empty.

    Empty pieces may be among the equal ones, so they are taken off the number.  If that
    leaves none, it is 0, and the set may be similar to one that shares no piece with it.
    """
    for count, needed in similarity.cuts(len(tokens)):
        place = (tokens >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        names = mix(place[first] + np.uint64(count << 32))
        yield max(0, needed - count + len(first)), mix(np.add.reduceat(tokens, first) + names)


def _dealt_pieces(similarity: Similarity, buckets: int):
    """Deal the pieces of each text's set into buckets, each with all that are equal.

    Of those that several sets of a batch share, only one has to tell the bucket so.  The
    others are spread by set, which keeps buckets even however common a piece is.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                known: dict[int | None, list[tuple[int, np.ndarray]]] = {}
                for tokens in _document_sets(batch.column("text").slice(at, 1024), similarity.words):
                    key = _set_key(tokens)
                    if key not in known:
                        known[key] = list(set_pieces(tokens, similarity))
                cut = [(key, needed, pieces) for key, ways in known.items() for needed, pieces in ways]
                if cut:
                    yield _dealt_entries(cut, buckets)
    return run


def _dealt_entries(known: list[tuple[int, int, np.ndarray]], buckets: int) -> pa.RecordBatch:
    sizes = [len(pieces) for _, _, pieces in known]
    hashes = np.concatenate([pieces for _, _, pieces in known])
    order = np.argsort(hashes)
    hashes = hashes[order]
    entries = np.empty(len(hashes), ENTRY)
    entries["set_key"] = np.repeat(np.array([key for key, _, _ in known], np.int64), sizes)[order]
    entries["piece"] = hashes >> np.uint64(32)
    entries["needed"] = np.repeat(np.array([min(needed, 32767) for _, needed, _ in known], np.int16), sizes)[order]
    repeats = hashes[1:] == hashes[:-1]
    later = np.append(False, repeats)
    entries["needed"][later | np.append(repeats, False)] *= -1
    bucket = np.where(later, entries["set_key"].astype(np.uint64), hashes) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, first = np.unique(bucket[order], return_index=True)
    ends = np.append(first, len(entries)).astype(np.int32) * ENTRY.itemsize
    return pa.RecordBatch.from_arrays([
        pa.array(found.astype(np.int64)),
        pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(entries[order].tobytes())])],
        names=["bucket", "entries"])


def _shared_pieces(bucket: pa.Table) -> pa.Table:
    """A row for each piece of a bucket that a set shares with different sets."""
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), ENTRY)
    entries = entries[np.argsort(entries["piece"])]
    first = np.flatnonzero(np.append(True, entries["piece"][1:] != entries["piece"][:-1]))
    shared = (np.minimum.reduceat(entries["set_key"], first) < np.maximum.reduceat(entries["set_key"], first)) \
        | (np.minimum.reduceat(entries["needed"], first) <= 0)
    kept = entries[np.repeat(shared, np.diff(np.append(first, len(entries))))]
    rows = pa.table({"set_key": kept["set_key"].copy(), "needed": np.abs(kept["needed"]).astype(np.int32), "piece": kept["piece"].copy()})
    return rows.group_by(rows.column_names).aggregate([]).select(["set_key", "needed"])


def _candidate_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_document_sets(batch.column("text"), length))
            yield pa.RecordBatch.from_arrays([pa.array([_set_key(t) for t in sets], pa.int64()),
                                              pa.array([t.tobytes() for t in sets], pa.binary())], names=["set_key", "tokens"])
    return run


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Positions of all similar pairs, within `left` or between `left` and `right`.

    Columns are the groups of a token-group matrix first, and the members of an
    opened group after that; both times a set's overlaps are sums of matrix rows.
    """
    owners = left if right is None else right
    order = sorted(range(len(owners)), key=lambda i: (int(owners[i][0]), len(owners[i])))
    vocabulary, rows = np.unique(np.concatenate([owners[i] for i in order]), return_inverse=True)
    sizes = np.array([len(owners[i]) for i in order])
    member = np.repeat(np.arange(len(order)), sizes)
    unions = np.zeros((len(vocabulary), -(-len(order) // GROUP_SETS)), np.uint8)
    unions[rows, member // GROUP_SETS] = 1
    smallest = np.minimum.reduceat(sizes, np.arange(0, len(order), GROUP_SETS))
    known = [np.searchsorted(vocabulary, t) for t in left]
    known = [k[vocabulary[np.minimum(k, len(vocabulary) - 1)] == t] for k, t in zip(known, left, strict=True)]
    asks: dict[int, list[int]] = {}
    for i, k in enumerate(known):
        overlap = unions[k].sum(axis=0, dtype=np.int64)
        # 100 * o >= percent * (a + b - o), with b at least the smallest member and at least o
        needed = percent * np.maximum(len(left[i]) + smallest, len(left[i]) + overlap * 0)
        for g in np.flatnonzero((100 + percent) * overlap >= needed).tolist():
            asks.setdefault(g, []).append(i)
    found = []
    starts = np.concatenate(([0], np.cumsum(sizes)))
    for g, queries in asks.items():
        a, b = g * GROUP_SETS, min((g + 1) * GROUP_SETS, len(order))
        inside = slice(starts[a], starts[b])
        members = np.zeros((len(vocabulary), b - a), np.uint8)
        members[rows[inside], member[inside] - a] = 1
        for i in queries:
            overlap = members[known[i]].sum(axis=0, dtype=np.int64)
            enough = (100 + percent) * overlap >= percent * (len(left[i]) + sizes[a:b])
            found += [(i, order[a + j]) for j in np.flatnonzero(enough).tolist()]
    return [(i, j) for i, j in found if right is not None or i < j]


def _spanning_links(similarity: Similarity):
    """Compare the one or two blocks of a task and keep links that connect what is similar."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        sides: dict[int, tuple[list[int], list[np.ndarray]]] = {}
        for key, side, tokens in zip(table["set_key"].to_pylist(), table["side"].to_pylist(),
                                     table["tokens"].to_pylist(), strict=True):
            keys, sets = sides.setdefault(side, ([], []))
            keys.append(key)
            sets.append(np.frombuffer(tokens, np.uint64))
        if len(sides) == 2:
            (left_keys, left), (right_keys, right) = sides[0], sides[1]
        else:
            ((left_keys, left),), right_keys, right = sides.values(), None, None
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.get(x, x) != x:
                root[x] = root.get(root[x], root[x])
                x = root[x]
            return x

        links = []
        for i, j in linked_pairs(left, right, similarity.percent):
            a, b = left_keys[i], (right_keys or left_keys)[j]
            ra, rb = top(a), top(b)
            if ra != rb:
                root[max(ra, rb)] = min(ra, rb)
                links.append((a, b))
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=schema)
    return run


def _parts() -> Column:
    """Blocks needed for the rows of a group that has set_key and n_shingles."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS),
                      F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _dealt(parts: str | int) -> Column:
    return F.pmod(F.xxhash64("set_key"), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def _spanning(rows: DataFrame, value: str, owner: str) -> DataFrame:
    """Rows whose `value` several owners hold, with the smallest of them as `first`.

    Values are summed up before they are joined back, so a very common one can be split.
    """
    held = rows.groupBy(value).agg(F.min(owner).alias("first"), F.max(owner).alias("last")).where("first < last")
    return rows.join(held.drop("last"), value)


def _near_sets(texts: DataFrame, shingles: int, similarity: Similarity) -> DataFrame:
    """The keys of sets that share enough pieces with others to be similar to one; `shingles` is the size of all sets."""
    buckets = 1 + sum(pieces for pieces, _ in similarity.cuts(shingles)) // BUCKET_PIECES
    return texts.select("text").mapInArrow(_dealt_pieces(similarity, buckets), "bucket long, entries binary") \
        .groupBy("bucket").applyInArrow(_shared_pieces, "set_key long, needed int") \
        .groupBy("set_key", "needed").agg(F.count("*").alias("n")).where("n >= needed").select("set_key").distinct()


def _print_rows(similarity: Similarity):
    """One row per fingerprint of each set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(raw.as_buffer(), np.int64) for raw in batch.column("tokens")]
            if sets:
                known = [similarity.fingerprints(len(t)) for t in sets]
                owner = pa.array(np.repeat(np.arange(len(sets)), [n for n, _ in known]))
                yield pa.RecordBatch.from_arrays([
                    batch.column("set_key").take(owner), pa.array([needed for _, needed in known], pa.int32()).take(owner),
                    pa.array(np.concatenate([t[:n] for t, (n, _) in zip(sets, known, strict=True)]))], names=["set_key", "needed", "print"])
    return run


def _likely_sets(tokens: DataFrame, similarity: Similarity) -> DataFrame:
    """(set_key, needed, print) of sets that share enough fingerprints with others to be similar to one."""
    prints = tokens.mapInArrow(_print_rows(similarity), "set_key long, needed int, print long")
    return _open(prints.withColumn("group", F.col("set_key"))).select("set_key", "needed", "print")


def _hub_tasks(likely: DataFrame, sizes: DataFrame) -> DataFrame:
    """Tasks that compare each set with the hubs it may be similar to.

    The hub of a fingerprint is the set whose fingerprints are shared most widely, as
    those of the text that others were copied from are.  A hub with many followers is
    repeated for each block of them.
    """
    holders = likely.groupBy("print").agg(F.count("*").alias("holders"))
    weights = likely.join(holders, "print").groupBy("set_key").agg(F.sum("holders").alias("weight"))
    widest = likely.join(weights, "set_key").groupBy("print").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("hub"))
    hubs = likely.join(widest, "print").where("hub <> set_key") \
        .groupBy("set_key", "hub").agg(F.count("*").alias("n"), F.min("needed").alias("needed")).where("n >= needed")
    followers = stored(hubs.select("set_key", "hub").join(sizes, "set_key"))
    parts = followers.groupBy("hub").agg(_parts().alias("parts"))
    asking = followers.join(parts, "hub").select("set_key", "hub", _dealt("parts").alias("low"), F.lit(0).alias("side"))
    asked = parts.select(F.col("hub").alias("set_key"), "hub", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("low"),
                         F.lit(1).alias("side"))
    return asking.unionByName(asked).select("set_key", F.col("hub").alias("task"), "low", F.col("low").alias("high"), "side")


def _open(ranges: DataFrame) -> DataFrame:
    """Fingerprints held by several groups, of sets that have enough of those to link with another group."""
    return _spanning(ranges, "print", "group").withColumn("n", F.count("*").over(Window.partitionBy("set_key"))) \
        .where("n >= needed").select("set_key", "group", "needed", "print", "first")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each set; 32 bits of it do, as a false match only keeps a set longer."""
    for batch in batches:
        sets = [np.frombuffer(raw.as_buffer(), np.uint64) for raw in batch.column("tokens")]
        if sets:
            sizes = [len(t) for t in sets]
            owner = pa.array(np.repeat(np.arange(len(sets)), sizes))
            yield pa.RecordBatch.from_arrays([
                batch.column("set_key").take(owner), batch.column("group").take(owner), pa.array(sizes, pa.int32()).take(owner),
                pa.array(np.concatenate(sets).astype(np.uint32).view(np.int32))], names=["set_key", "group", "size", "shingle"])


def _unjoined(likely: DataFrame, groups: DataFrame, tokens: DataFrame, similarity: Similarity) -> DataFrame:
    """Sets that may be similar to a set of another group, with their group and cluster.

    `groups` has node and component.  Similar sets of different groups have several
    fingerprints in common, each held by more than one group, and so are at least
    `percent` % of their shingles.  That leaves out texts that merely share passages.
    """
    ranges = stored(_open(likely.join(groups.withColumnsRenamed({"node": "set_key", "component": "group"}), "set_key", "left")
                          .withColumn("group", F.coalesce("group", "set_key"))))
    shingles = tokens.join(ranges.select("set_key", "group").distinct(), "set_key").select("set_key", "group", "tokens") \
        .mapInArrow(_shingle_rows, "set_key long, group long, size int, shingle int")
    covered = _spanning(shingles, "shingle", "group").groupBy("set_key", "size").agg(F.count("*").alias("elsewhere")) \
        .where(100 * F.col("elsewhere") >= similarity.percent * F.col("size")).select("set_key")
    left = stored(_open(ranges.drop("first").join(covered, "set_key")).select("set_key", "group", "first").distinct())
    clusters = connected_components(left.select(F.col("group").alias("a"), F.col("first").alias("b")).distinct())
    return left.select("set_key", "group").distinct().join(clusters.withColumnRenamed("node", "group"), "group")


def _block_tasks(clusters: DataFrame) -> DataFrame:
    """Tasks that compare the sets of each cluster, except within its largest group.

    `clusters` has set_key, group, component and n_shingles.  Sets are dealt into blocks
    by hash.  Long texts make more blocks, so a block's memory does not depend on the
    texts' lengths.  Blocks of the largest group come last and only meet the others.
    """
    sizes = clusters.groupBy("component", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("component").agg(F.max(F.struct("n", "group"))["group"].alias("largest"))
    marked = clusters.join(largest, "component").withColumn("main", F.col("group") == F.col("largest"))
    parts = marked.groupBy("component", "main").agg(_parts().alias("parts"))
    counts = parts.groupBy("component").agg(
        F.coalesce(F.max(F.when(~F.col("main"), F.col("parts"))), F.lit(0)).alias("others"),
        F.max(F.when(F.col("main"), F.col("parts"))).alias("mains")).where("others > 0")
    numbered = marked.join(counts, "component").withColumn(
        "block", F.when(F.col("main"), F.col("others") + _dealt("mains")).otherwise(_dealt("others")))
    meets = F.sequence(F.lit(0), F.when(F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    pairs = F.transform(meets, lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high"),
        (other < F.col("block")).cast("int").alias("side")))
    return numbered.select("set_key", F.col("component").alias("task"), F.explode(pairs).alias("p")) \
        .select("set_key", "task", "p.low", "p.high", "p.side")


def _links(tokens: DataFrame, tasks: DataFrame, similarity: Similarity) -> DataFrame:
    return tokens.join(tasks, "set_key").groupBy("task", "low", "high") \
        .applyInArrow(_spanning_links(similarity), "a long, b long")


def near_duplicates(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The similarity component of every document.

    Words are runs without white space; A-Z count as a-z.  A text's set holds its
    distinct shingles; a text with fewer words is one shingle, and a null, empty
    or blank text has an empty set, which links with nothing.  Documents with
    equal sets are linked.  Only columns doc_id and text are read.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links).  Repeated rows are documents with equal sets, and texts
    that share an id are compared like any others.  Rows without a doc_id belong to a component only if a row with one has an equal set.
    """
    return settled(partial(_components, documents.select("doc_id", "text"), similarity))


def _components(texts: DataFrame, similarity: Similarity) -> DataFrame:
    sets = stored(texts.mapInArrow(_set_rows(similarity.words), "doc_id long, n_shingles long, set_key long"))
    owners = sets.where("set_key is not null").groupBy("set_key") \
        .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    shingles = sets.agg(F.sum("n_shingles")).first()[0] or 0
    near = _near_sets(texts.where("doc_id is not null"), shingles, similarity)

    wanted = stored(owners.join(near, "set_key").where("doc_id is not null"))
    sizes = wanted.select("set_key", "n_shingles")
    tokens = stored(texts.join(checked_broadcast(wanted.select("doc_id"), BROADCAST_IDS), "doc_id", "left_semi")
                    .mapInArrow(_candidate_sets(similarity.words), "set_key long, tokens binary")
                    .join(wanted.select("set_key"), "set_key", "left_semi").dropDuplicates(["set_key"]))
    likely = stored(_likely_sets(tokens, similarity))
    groups = stored(connected_components(_links(tokens, _hub_tasks(likely, sizes), similarity)))
    rest = stored(_unjoined(likely, groups, tokens, similarity).join(sizes, "set_key"))
    links = _links(tokens, _block_tasks(rest), similarity)
    joined = connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    classes = owners.drop("n_shingles").join(joined.withColumnRenamed("node", "set_key"), "set_key", "left") \
        .withColumn("class", F.coalesce("component", "set_key"))
    smallest = classes.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "class").select("set_key", "component_id")
    return sets.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
