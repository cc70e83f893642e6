"""Pack tokenised examples into training sequences under several limits at once.

A sequence may hold so many tokens, segments and loss-bearing tokens.  An example
that is longer than a sequence fills whole ones, and its rest waits with others.
Open sequences take the waiting example whose needs point the same way as the room
that is left (the largest dot product of the two, each as a share of its limit).
Where none fits, one is cut to fill the gap.  A sequence that cannot be filled is
closed at a power of two, a length that needs no padding.

Every task packs the rows it reads and holds a bounded number of examples, so
nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Examples that wait for room in one task.
WAITING = 256
# Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_000_000
CLOSING_ID = 0

_LONG_SPACE = re.compile(r"[ \n]\s")
_PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


@dataclass(frozen=True)
class Limits:
    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass
class WordTokenizer:
    """The ids of texts, word by word where that gives the same ones, with those of words remembered.

    Byte-level vocabularies start a new piece at a space or line break between other
    characters, and between a letter or digit and punctuation, so these parts can be
    encoded apart.  Texts with longer white space or with one of the vocabulary's added
    tokens are encoded whole, and so are all texts if a file has other rules.
    """

    path: str
    plain: bool = False
    known: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.model = Tokenizer.from_file(self.path)
        self.model.encode_special_tokens = self.plain
        rules = json.loads(self.model.to_str())
        split = rules["pre_tokenizer"] or {}
        self.by_word = not rules["normalizer"] and not rules["post_processor"] and not rules["truncation"] \
            and (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) == ("ByteLevel", True, False)
        self.added = [t["content"] for t in rules["added_tokens"]]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, from those of their stems and closing punctuation."""
        cut = {}
        for word in words:
            stem = word.rstrip(_PUNCTUATION)
            cut[word] = (stem, word[len(stem):]) if stem and stem[-1].isalnum() else (word, "")
        new = list({part for parts in cut.values() for part in parts}.difference(self.known))
        self.known.update(zip(new, self._encode(new), strict=True))
        self.known.update((word, self.known[stem] + self.known[rest]) for word, (stem, rest) in cut.items())

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of a text."""
        if not self.by_word or text.endswith((" ", "\n")) or _LONG_SPACE.search(text) or any(t in text for t in self.added):
            return self._encode([text])[0]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        words = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if "\0" not in text else [text]
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            self._learn(set(words).difference(self.known))
            return b"".join(map(self.known.__getitem__, words))


_TOKENIZERS: dict[tuple[str, bool], WordTokenizer] = {}


def _tokenizer(path: str, plain: bool) -> WordTokenizer:
    if (path, plain) not in _TOKENIZERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        _TOKENIZERS[path, plain] = WordTokenizer(path, plain)
    return _TOKENIZERS[path, plain]


@dataclass
class Example:
    """What is left of one document: ids from `start` on; its last `loss` ids bear loss."""

    doc: object
    total: int
    start: int
    ids: bytes
    loss: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def head(self, n: int) -> tuple[Example, Example | None]:
        """Cut off the first n ids."""
        if n >= len(self):
            return self, None
        rest = min(self.loss, len(self) - n)
        return (Example(self.doc, self.total, self.start, self.ids[:4 * n], self.loss - rest),
                Example(self.doc, self.total, self.start + n, self.ids[4 * n:], rest))


class Packer:
    """Fills sequences one at a time from the waiting examples."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.waiting: list[Example] = []

    def add(self, example: Example) -> Iterator[list[Example]]:
        while example and len(example) >= self.limits.tokens:
            n = min(self.limits.tokens, len(example) - example.loss + self.limits.loss_tokens)
            if n < self.limits.tokens:
                break
            piece, example = example.head(n)
            yield [piece]
        if example:
            self.waiting.append(example)
        if len(self.waiting) >= WAITING:
            yield from self.pack(WAITING // 2)

    def pack(self, leave: int = 0) -> Iterator[list[Example]]:
        """Build sequences until at most `leave` examples wait."""
        while len(self.waiting) > leave:
            yield from self._sequence(last=not leave)

    def _sequence(self, last: bool) -> Iterator[list[Example]]:
        needs = np.array([(len(e), 1, e.loss) for e in self.waiting], float)
        shares = needs / self.caps
        free, room, taken, cut = np.ones(len(needs), bool), self.caps.copy(), [], None
        while room[0] > 0 and room[1] > 0:
            fits = free & (needs <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, shares @ (room / self.caps), -1)))
                free[best] = False
                taken.append(self.waiting[best])
                room -= needs[best]
                continue
            if not free.any():
                break
            longest = int(np.argmax(np.where(free, needs[:, 0], -1)))
            example = self.waiting[longest]
            n = int(min(room[0], len(example) - example.loss + room[2]))
            if n <= 0:
                break
            piece, cut = example.head(n)
            free[longest] = False
            taken.append(piece)
            break
        self.waiting = [e for e, f in zip(self.waiting, free.tolist(), strict=True) if f] + ([cut] if cut else [])
        yield from self._closed(taken, last and not self.waiting)

    def _closed(self, pieces: list[Example], last: bool) -> Iterator[list[Example]]:
        """Cut what is not full to a power of two; the surplus waits, or closes the same way."""
        while pieces:
            size = sum(map(len, pieces))
            full = size if size == self.limits.tokens else 1 << (size.bit_length() - 1)
            sequence, rest, room = [], [], full
            for p in pieces:
                piece, more = p.head(room) if room else (None, p)
                if piece:
                    sequence.append(piece)
                    room -= len(piece)
                if more:
                    rest.append(more)
            yield sequence
            if not last:
                self.waiting += rest
                return
            pieces = rest


def pack_documents(documents: DataFrame, tokenizer_path: str, limits: Limits = Limits(), with_ids: bool = True,
                   plain: bool = False) -> DataFrame:
    """Tokenise documents, close each with id 0 and pack them into sequences.

    Each id lies in exactly one piece.  One row per piece: doc_id, start (ids of its
    document before it), length, ids_crc32, doc_tokens, sequence_id, offset in the
    sequence and, on request, the ids.  `tokenizer_path` is a tokenizer file that all
    executors can read.  A null or empty text is its closing id alone; all tokens of
    a document bear loss, or the last `n_loss_tokens` where such a column exists.  A
    control string in a text, such as `<|endoftext|>`, has the id that the vocabulary gives
    it; with `plain` it is encoded like other text.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    loss = F.col("n_loss_tokens") if "n_loss_tokens" in documents.columns else F.lit(None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(tokenizer_path, plain), Packer(limits)
        number = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        tokens: list[bytes] = []

        def add(sequence: list[Example]) -> None:
            nonlocal number
            offset = 0
            for p in sequence:
                rows.append((p.doc, p.start, len(p), zlib.crc32(p.ids), p.total, number, offset))
                offset += len(p)
                if with_ids:
                    tokens.append(p.ids)
            number += 1

        def batch_of() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * len(names))]
            if with_ids:
                ends = np.concatenate(([0], np.cumsum([len(t) // 4 for t in tokens]))).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(tokens), np.int32)))
            rows.clear()
            tokens.clear()
            return pa.RecordBatch.from_arrays(columns, names=[*names, "ids"] if with_ids else names)
        closing = np.array([CLOSING_ID], np.uint32).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = part.column("text").fill_null("").to_pylist()
                for doc, ids, n in zip(part.column("doc_id").to_pylist(), map(tokenizer.encode, texts),
                                       part.column("n_loss").to_pylist(), strict=True):
                    total = len(ids) // 4 + 1
                    for sequence in packer.add(Example(doc, total, 0, ids + closing, total if n is None else min(max(n, 0), total))):
                        add(sequence)
                yield batch_of()
        for sequence in packer.pack():
            add(sequence)
        yield batch_of()
    return documents.select("doc_id", "text", loss.cast("long").alias("n_loss")).mapInArrow(
        run, schema + ", ids array<int>" * with_ids)
