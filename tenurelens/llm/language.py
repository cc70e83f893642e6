"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over lower-case letters, with
everything else as a word gap.  Letter sequences are packed into integers, kept in
sorted arrays with the log-probability under every language beside them.  A text
gets the language with the lowest cross-entropy per character.  A text that is
much harder to predict than the language's own texts is marked as not accepted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.sampling import sampled_texts

ORDER = 4
BITS = 16
# Most letters with a class of their own; the last class holds letters that the sample lacks.
OWN_LETTERS = (1 << BITS) - 2
SLICE_CHARS = 1_000_000
# Texts read per language to fit the models; every fifth calibrates them.
SAMPLE_PER_LANGUAGE = 1_500
SAMPLE_CHARS = 10_000_000
# Share of a language's calibration texts that its entropy bound lets through.
ACCEPTED_SHARE = 0.995
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModels:
    """Per order, sorted sequence keys and their log-probabilities, one column per language."""

    languages: tuple[str, ...]
    classes: np.ndarray
    keys: tuple[np.ndarray, ...]
    logs: tuple[np.ndarray, ...]
    contexts: tuple[np.ndarray, ...]
    backoffs: tuple[np.ndarray, ...]
    unseen: tuple[float, ...]
    sharpness: float
    bounds: tuple[float, ...]


def _letter_classes(letters: Counter) -> np.ndarray:
    classes = np.zeros(0x110000, np.uint16)
    classes[[c for c in range(0x110000) if chr(c).isalpha()]] = OWN_LETTERS + 1
    ranked = sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:OWN_LETTERS]
    for i, (letter, _) in enumerate(ranked):
        classes[ord(letter)] = i + 1
    return classes


def _sequences(texts: list[str], classes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of rows: first row, packed sequence of each scored position, row edges, letters per row."""
    gap = "\n" * (ORDER - 1)
    row = 0
    while row < len(texts):
        stop, size = row, 0
        while stop < len(texts) and (stop == row or size + len(texts[stop]) <= SLICE_CHARS):
            size += len(texts[stop]) + len(gap)
            stop += 1
        lowered = [t.lower() for t in texts[row:stop]]
        joined = gap + gap.join(lowered) + gap
        code = classes[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
        packed = code.copy()
        for i in range(1, ORDER):
            packed[i:] |= code[:-i] << np.uint64(BITS * i)
        scored = (code > 0) | np.concatenate(([False], code[:-1] > 0))
        lengths = np.array([len(t) for t in lowered]) + len(gap)
        edges = np.concatenate(([0], np.cumsum(lengths))) + len(gap)
        before = np.concatenate(([0], np.cumsum(scored)))
        letters = np.concatenate(([0], np.cumsum(code > 0)))
        yield row, packed[scored], before[edges], np.diff(letters[edges])
        row = stop


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _log_probabilities(packed: np.ndarray, m: LanguageModels) -> np.ndarray:
    """Log-probability of each position's last letter under each language."""
    at, hit = _find(m.keys[-1], packed)
    logs = m.logs[-1][at]
    missing = np.flatnonzero(~hit)
    logs[missing] = 0
    for order in range(ORDER, 1, -1):
        if not len(missing):
            break
        wanted = packed[missing] & np.uint64((1 << BITS * order) - 1)
        at, seen = _find(m.contexts[order - 1], wanted >> np.uint64(BITS))
        logs[missing[seen]] += m.backoffs[order - 1][at[seen]]
        at, hit = _find(m.keys[order - 2], wanted & np.uint64((1 << BITS * (order - 1)) - 1))
        logs[missing[hit]] += m.logs[order - 2][at[hit]]
        missing = missing[~hit]
    logs[missing] += np.array(m.unseen, np.float32)
    return logs


def cross_entropies(texts: list[str], m: LanguageModels) -> tuple[np.ndarray, np.ndarray]:
    """Mean negative log-probability per position for each text and language, and letters per text."""
    found, letters = np.zeros((len(texts), len(m.languages))), np.zeros(len(texts), np.int64)
    for row, packed, edges, count in _sequences(texts, m.classes):
        sums = np.zeros((len(packed) + 1, len(m.languages)))
        np.cumsum(_log_probabilities(packed, m), axis=0, out=sums[1:])
        size = np.maximum(np.diff(edges), 1)[:, None]
        found[row:row + len(count)] = (sums[edges[:-1]] - sums[edges[1:]]) / size
        letters[row:row + len(count)] = count
    return found, letters


def _kneser_ney(counts: dict[int, np.ndarray], languages: int, letters: int) -> tuple[list, list, list, list, list]:
    """Tables of every order from the counts of the longest sequences per language.

    The last list has the log-probability of a letter that no text had, per language.
    """
    keys = {ORDER: np.array(sorted(counts), np.uint64)}
    tally = {ORDER: np.array([counts[int(k)] for k in keys[ORDER]], float)}
    for order in range(ORDER - 1, 0, -1):  # in how many longer sequences each one ends
        ends = keys[order + 1] & np.uint64((1 << BITS * order) - 1)
        keys[order], at = np.unique(ends, return_inverse=True)
        tally[order] = np.zeros((len(keys[order]), languages))
        np.add.at(tally[order], at, tally[order + 1] > 0)
    uniform = 1.0 / (letters + 2)
    logs, contexts, backoffs, lower = [], [], [], None
    for order in range(1, ORDER + 1):
        before, at = np.unique(keys[order] >> np.uint64(BITS), return_inverse=True)
        total, kinds = np.zeros((2, len(before), languages))
        np.add.at(total, at, tally[order])
        np.add.at(kinds, at, tally[order] > 0)
        once, twice = (tally[order] == 1).sum(axis=0), (tally[order] == 2).sum(axis=0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        rest = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if lower is None:
            shorter = uniform
        else:
            shorter = lower[np.searchsorted(keys[order - 1], keys[order] & np.uint64((1 << BITS * (order - 1)) - 1))]
        lower = np.maximum(tally[order] - discount, 0) / np.maximum(total[at], 1) + rest[at] * shorter
        logs.append(np.log(lower).astype(np.float32))
        contexts.append(before)
        backoffs.append(np.log(rest).astype(np.float32))
    return [keys[o] for o in range(1, ORDER + 1)], logs, contexts, backoffs, (backoffs[0][0] + np.log(uniform)).tolist()


def fit_languages(documents: DataFrame, labels: DataFrame) -> LanguageModels | None:
    """Fit one model per value of `labels` (doc_id, label) on a bounded sample of texts.

    Without a single labelled text there is nothing to learn, and no model.
    """
    names = sorted(r[0] for r in labels.where("label is not null").select("label").distinct().collect())
    texts, names_of = [], []
    for r in sampled_texts(documents, labels, names, SAMPLE_PER_LANGUAGE, SAMPLE_CHARS).orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        texts.append(r["text"])
        names_of.append(r["label"])
    if not texts:
        return None
    languages = tuple(sorted(set(names_of)))
    own = np.array([languages.index(n) for n in names_of])
    letters = Counter()
    for t in texts:
        letters.update(t.lower())
    letters = Counter({c: n for c, n in letters.items() if c.isalpha()})
    classes = _letter_classes(letters)
    fits = np.arange(len(texts)) % 5 > 0 if len(texts) >= 10 * len(languages) else np.ones(len(texts), bool)
    counts: dict[int, np.ndarray] = {}
    for i in range(len(languages)):
        for _, packed, _, _ in _sequences([t for t, fit, o in zip(texts, fits, own, strict=True) if fit and o == i], classes):
            for key, n in zip(*map(np.ndarray.tolist, np.unique(packed, return_counts=True)), strict=True):
                counts.setdefault(key, np.zeros(len(languages)))[i] += n
    if not counts:
        counts[0] = np.ones(len(languages))
    tables = [tuple(t) for t in _kneser_ney(counts, len(languages), min(len(letters), OWN_LETTERS))]
    model = LanguageModels(languages, classes, *tables, 1.0, (np.inf,) * len(languages))
    chosen = np.flatnonzero(~fits) if (~fits).any() else np.arange(len(texts))
    entropy, size = cross_entropies([texts[i] for i in chosen], model)
    truth = own[chosen]

    def loss(sharpness: float) -> float:
        return -float(np.mean(np.log(_confidence(entropy, size, sharpness)[np.arange(len(truth)), truth] + 1e-4)))
    sharpness = min((0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0), key=loss)
    bounds = tuple(float(np.quantile(e, ACCEPTED_SHARE)) if len(e := entropy[truth == i, i]) else np.inf
                   for i in range(len(languages)))
    return LanguageModels(languages, classes, *tables, sharpness, bounds)


def _confidence(entropy: np.ndarray, letters: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language: its likelihood, softened by `sharpness`, among all."""
    weight = -entropy * letters[:, None] * sharpness
    weight = np.exp(weight - weight.max(axis=1, keepdims=True))
    return weight / weight.sum(axis=1, keepdims=True)


def identify_languages(documents: DataFrame, model: LanguageModels | None) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), cross_entropy and accepted for every row.

    A null text or one without letters is `und` with score 0 and is not accepted; without
    a model all texts are.
    """
    if model is None:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    schema = pa.schema([("lang_pred", pa.string()), ("score", pa.float64()), ("cross_entropy", pa.float64()),
                        ("accepted", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropy, letters = cross_entropies(batch.column("text").fill_null("").to_pylist(), model)
            best = entropy.argmin(axis=1)
            rows = np.arange(len(best))
            score = np.where(letters > 0, _confidence(entropy, letters, model.sharpness)[rows, best], 0.0)
            lowest = entropy[rows, best]
            names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best.tolist(), letters.tolist(), strict=True)]
            accepted = (letters > 0) & (lowest <= np.array(model.bounds)[best])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[
                pa.array(v, f.type) for v, f in zip((names, score, lowest, accepted), schema, strict=True)]],
                names=["doc_id", *schema.names])
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean")
