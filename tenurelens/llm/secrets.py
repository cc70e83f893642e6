"""Secrets in texts, also under layers of encoding.

Each text starts a worklist.  Every entry is scanned, then unwrapped: percent
escapes, Unicode escapes, and base64 runs that hold text or compressed text, each
line for itself and consecutive lines as one run.  New texts join the list until none is
left; one that was seen before is not taken up again, so decodings that repeat themselves
end.  Every stretch of a text remembers which range of the original it came from, and so
does every secret.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import chain
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.spans import count_kind, spans_text

KINDS = ("assign", "access", "hex")
# A compressed layer that unfolds to more bytes is read in pieces of this size, which overlap by half.
PIECE_BYTES = 32_000_000
# The base64 length of the shortest secret, such as `token=` and six characters.
MIN_ENCODED = 16

_ASSIGN = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}={0,2}" % MIN_ENCODED)
# A run may start inside a path or a name; what follows these characters is tried on its own.
_INNER = re.compile(r"(?<=[/_-])(?=([A-Za-z0-9+/_-]{%d}))" % MIN_ENCODED)
_STANDARD = {45: "+", 95: "/"}
_LONG_WORD = re.compile(r"\S{%d}" % MIN_ENCODED)
_READABLE = re.compile(rb"[\x20-\x7e]{12}")
_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:[\x20\t\r]*+\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")


@dataclass
class Places:
    """Which range of the original text each character of a layer came from.

    Stretch i starts at at[i].  Its characters either stand for one each from low[i] on
    (high[i] is None), or all came from low[i] to high[i].
    """

    at: list[int] = field(default_factory=list)
    low: list[int] = field(default_factory=list)
    high: list[int | None] = field(default_factory=list)

    def add(self, at: int, low: int, high: int | None = None) -> None:
        self.at.append(at)
        self.low.append(low)
        self.high.append(high)

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The original range of the characters from `start` to `end`."""
        first, last = bisect_right(self.at, start) - 1, bisect_right(self.at, end - 1) - 1
        low = self.low[first] + (start - self.at[first] if self.high[first] is None else 0)
        return low, self.high[last] if self.high[last] is not None else self.low[last] + end - self.at[last]

    def copy(self, start: int, end: int, other: Places, at: int) -> None:
        """Append the stretches from `start` to `end` to another layer's, which has `at` characters so far."""
        i = bisect_right(self.at, start) - 1
        while start < end:
            stop = min(self.at[i + 1], end) if i + 1 < len(self.at) else end
            other.add(at, self.low[i] + (start - self.at[i] if self.high[i] is None else 0), self.high[i])
            at, start, i = at + stop - start, stop, i + 1


def scan(text: str, long_words: bool = True) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in one text as it stands."""
    lowered = text.lower()
    if any(n in lowered for n in _NAMES):
        yield from (("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6)
    if "AKIA" in text:
        yield from (("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20)
    if long_words:
        yield from (("hex", m.start(), m.end()) for m in _HEX.finditer(text))


def _percent(run: str) -> str | None:
    try:
        return unquote_to_bytes(run).decode()
    except UnicodeDecodeError:
        return None


def _escapes(run: str) -> str | None:
    codes = [int(x, 16) for x in re.findall(r"[0-9A-Fa-f]{4}|(?<=x)[0-9A-Fa-f]{2}", run)]
    try:
        return "".join(map(chr, codes)).encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


def _packed(data: bytes) -> bool:
    """The data starts a zlib or gzip stream."""
    if data[:2] != b"\x1f\x8b" and not (data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0):
        return False
    try:
        zlib.decompressobj(47).decompress(data, 1000)
    except zlib.error:
        return False
    return True


def _inflated(data: bytes, whole: bool = False) -> bytes | None:
    """The content of a zlib or gzip stream, up to one byte more than a piece; None for other data.

    With `whole`, nothing may follow the stream.
    """
    if not _packed(data):
        return None
    stream = zlib.decompressobj(47)
    try:
        found = stream.decompress(data, PIECE_BYTES + 1)
    except zlib.error:
        return None
    return found if len(found) > PIECE_BYTES or stream.eof and not (whole and stream.unused_data) else None


def _parts(packed: Iterator[bytes]) -> Iterator[bytes]:
    """The content of a stream that comes in parts, in parts of up to half a piece; damage ends it."""
    stream = zlib.decompressobj(47)
    for data in packed:
        while not stream.eof:
            try:
                found = stream.decompress(data, PIECE_BYTES // 2)
            except zlib.error:
                return
            if not found:
                break
            yield found
            data = stream.unconsumed_tail


def _pieces(data: bytes) -> Iterator[str]:
    """The text in a long compressed layer, however often it was compressed, in overlapping pieces."""
    parts = iter([data])
    while _packed(first := next(parts, b"")):
        parts = _parts(chain([first], parts))
    held = b""
    for part in chain([first], parts):
        yield (held + part).decode(errors="replace")
        held = (held + part)[-PIECE_BYTES // 2:]


def _text(data: bytes, lenient: bool) -> str | None:
    """The bytes as text, or None; if lenient, what can't be decoded is replaced in bytes that hold any text."""
    start = data[:1000]
    if len(data) % 2 == 0 and start.count(0) * 5 > len(start) * 2:
        return data.decode("utf-16-be" if start[:2] == b"\xfe\xff" or start[:1] == b"\0" else "utf-16-le", "replace")
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="replace") if lenient and _READABLE.search(data) else None


def _base64(run: str, whole: bool = False, lenient: bool = False) -> str | Iterator[str] | None:
    """The text in a base64 run, in pieces if it is long and compressed; None if it holds no text."""
    body = run.rstrip("=").translate(_STANDARD)
    if lenient and len(body) % 4 == 1:  # as where more of a path follows
        body = body[:-1]
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4))
    except binascii.Error:
        return None
    while (inner := _inflated(data, whole)) is not None and inner != data:
        if len(inner) > PIECE_BYTES:
            return _pieces(data)
        data = inner
    return _text(data, lenient)


def _starts_text(run: str) -> bool:
    """The first characters of a base64 run hold text or start a compressed stream, which noise rarely does."""
    head = base64.b64decode(run[:MIN_ENCODED].translate(_STANDARD))
    return bool(_READABLE.match(head)) or _packed(head) or max(head[::2].count(0), head[1::2].count(0)) > 4


def _base64_runs(text: str) -> Iterator[tuple[int, int, str | Iterator[str] | None]]:
    """Start, end and content of every base64 run on one line.

    A run that isn't text as a whole may start in a path or a name, so what follows each
    slash, hyphen and underscore is tried next.  Bytes that no text has are replaced last.
    """
    for m in _BASE64.finditer(text):
        start, plain = m.start(), _base64(m[0])
        if plain is None:
            start = next((i.start() for i in _INNER.finditer(text, m.start() + 1, m.end()) if _starts_text(i[1])), start)
            plain = _base64(text[start:m.end()], lenient=True)
        yield start, m.end(), plain


def _wrapped(text: str) -> Iterator[tuple[int, int, str | Iterator[str]]]:
    """Start, end and content of base64 that goes on over several lines.

    Only the last line of a run is shorter than the others, which tells it from words
    that stand alone on the lines around it.  Lines of mixed lengths are tried together too.
    """
    for m in _LINES.finditer(text):
        if m.end() - m.start() <= MIN_ENCODED:
            continue
        lines = [(m.start() + x.start(), m.start() + x.end()) for x in re.finditer(r"\S+", m[0])]
        runs, width, last = [], 0, 0
        for a, b in lines:
            if not runs or last < width or b - a > width:
                runs.append([])
                width = b - a
            runs[-1].append((a, b))
            last = b - a
        found = False
        for run in [*runs, lines] if len(runs) > 1 else runs:
            for part in (run, run[:-1]):  # a word on the next line may look like the last line
                plain = _base64("".join(text[a:b] for a, b in part), whole=True) if len(part) > 1 else None
                if plain is not None:
                    yield part[0][0], part[-1][1], plain
                    found = True
                    break
        for run in [] if found else [r for r in runs if len(r) > 1]:
            plain = _base64("".join(text[a:b] for a, b in run), lenient=True)
            if plain is not None:
                yield run[0][0], run[-1][1], plain


def _matches(pattern: re.Pattern, decode: Callable[[str], str | None]) -> Callable[[str], Iterator[tuple[int, int, str | None]]]:
    return lambda text: ((m.start(), m.end(), decode(m[0])) for m in pattern.finditer(text))


_LAYERS = (("percent", "%", _matches(_PERCENT, _percent)), ("unicode", "\\", _matches(_UNICODE, _escapes)), ("base64", "", _base64_runs))


def _apart(name: str, runs: Iterable[tuple[int, int, str | Iterator[str]]], origin: Places) -> Iterator[tuple[str, str, Places]]:
    """The contents of runs as texts of their own."""
    for start, end, plain in runs:
        for piece in (plain,) if isinstance(plain, str) else plain:
            places = Places()
            places.add(0, *origin.span(start, end))
            yield name, piece, places


def _unwrapped(text: str, origin: Places) -> Iterator[tuple[str, str, Places]]:
    """The text with the runs of one encoding decoded, for each encoding that it holds."""
    for name, hint, runs in _LAYERS:
        if hint not in text:
            continue
        parts, places, size, at, long = [], Places(), 0, 0, []
        for start, end, plain in runs(text):
            if not plain:
                continue
            if not isinstance(plain, str):
                long.append((start, end, plain))
                continue
            origin.copy(at, start, places, size)
            places.add(size + start - at, *origin.span(start, end))
            parts += text[at:start], plain
            size += start - at + len(plain)
            at = end
        if parts:
            origin.copy(at, len(text), places, size)
            parts.append(text[at:])
            yield name, "".join(parts), places
        yield from _apart(name, long, origin)
    yield from _apart("base64", _wrapped(text), origin)


def _digest(text: str) -> bytes:
    return blake2b(text.encode(errors="surrogatepass"), digest_size=16).digest()


def find_in_text(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, layers) of every secret, offsets into `text`; layers is empty for plain ones."""
    long_words = _LONG_WORD.search(text) is not None
    found = {(k, a, b): "" for k, a, b in scan(text, long_words)}
    if not long_words and "%" not in text and "\\" not in text and not any(
            m.end() - m.start() > MIN_ENCODED for m in _LINES.finditer(text)):
        return [(*span, layers) for span, layers in found.items()]
    # One text at a time is unwrapped further, and of the texts seen only digests stay.
    itself = Places()
    itself.add(0, 0)
    seen, work = {_digest(text)}, [("", _unwrapped(text, itself))]
    while work:
        path, layer = work[-1]
        name, plain, places = next(layer, (None, "", itself))
        if name is None:
            work.pop()
        elif (digest := _digest(plain)) not in seen:
            seen.add(digest)
            layers = f"{path}>{name}" if path else name
            for kind, a, b in scan(plain):
                found.setdefault((kind, *places.span(a, b)), layers)
            work.append((layers, _unwrapped(plain, places)))
    return [(*span, layers) for span, layers in found.items()]


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and `secrets`, an array of (kind, start, end, layers), for every row.

    Offsets count characters from 0, end exclusive.  A secret found under an
    encoding spans the encoded run it came from.  A null text counts as empty.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layers", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "layers"), s, strict=True)) for s in find_in_text(text)]
                     for text in batch.column("text").fill_null("").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, secrets array<struct<kind:string,start:int,end:int,layers:string>>")


def secrets_digest(documents: DataFrame) -> DataFrame:
    """Per row: counts and a digest of the secrets in the plain text, and all spans as text."""
    found = find_secrets(documents).withColumn("plain", F.filter("secrets", lambda s: s["layers"] == ""))
    return found.select(
        "doc_id", *[count_kind(F.col("plain"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans_text(F.col("plain"), KINDS), 256).alias("base_sha256"),
        spans_text(F.col("secrets"), KINDS).alias("spans"), (F.size("secrets") - F.size("plain")).alias("n_encoded"))
