"""Text quality from compression: which of two dictionaries suits a text better.

One zstandard dictionary is built from good texts and one from bad texts.  A text
is compressed with both; the difference of the sizes, divided by the text's length,
says which kind it resembles.  Logistic regression on that difference and on the
smaller size (texts that repeat themselves compress well with either) turns it into
a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.llm.sampling import sampled_texts

# Labelled texts read per class to fit a model; four fifths of the smaller class build each dictionary, the rest calibrate.
SAMPLE_PER_CLASS = 3_000
SAMPLE_CHARS = 30_000_000
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Added to lengths so that very short texts have moderate ratios.
LENGTH_PRIOR = 20


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    return [zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(d), level=LEVEL, write_content_size=False,
        write_checksum=False, write_dict_id=False) for d in (good, bad)]


def _features(texts: list[bytes], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    good, bad = compressors
    sizes = np.array([(len(good.compress(t)), len(bad.compress(t)), len(t)) for t in texts], float).reshape(-1, 3)
    length = sizes[:, 2] + LENGTH_PRIOR
    return np.stack([np.ones(len(sizes)), 10 * (sizes[:, 1] - sizes[:, 0]) / length,
                     np.minimum(sizes[:, 0], sizes[:, 1]) / length], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curvature, x.T @ (weight * (y - p)) - penalty * w)
    return w


def _dictionary(texts: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take the texts themselves
        return b" ".join([b"quality", *texts])[:DICTIONARY_BYTES]


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of `labels` (doc_id, label 0 or 1) and their texts.

    With a class missing, the dictionaries tell nothing apart and every text gets
    the share of label 1 (a half without labels).
    """
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sampled_texts(documents, labels, [0, 1], SAMPLE_PER_CLASS, SAMPLE_CHARS).orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        texts[row["label"]].append(row["text"].encode())
    if min(map(len, texts.values())) < 3:
        total = len(texts[0]) + len(texts[1])
        share = (len(texts[1]) + 1) / (total + 2)
        return QualityModel(_dictionary([]), _dictionary([]), (float(np.log(share / (1 - share))), 0.0, 0.0))
    cut = 4 * min(map(len, texts.values())) // 5
    good, bad = (_dictionary(texts[label][:cut]) for label in (1, 0))
    rest = [(t, label) for label in (0, 1) for t in texts[label][cut:]]
    kinds = np.array([y for _, y in rest])
    # The sample holds as many bad texts as good ones where it can; weights restore their true shares.
    found = dict(labels.where("label in (0, 1)").groupBy("label").count().collect())
    weight = np.array([found[0], found[1]])[kinds] / np.bincount(kinds)[kinds] * len(kinds) / sum(found.values())
    weights = _logistic(_features([t for t, _ in rest], _compressors(good, bad)), kinds.astype(float), weight)
    return QualityModel(good, bad, tuple(map(float, weights)))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model.good, model.bad)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).fill_null(b"").to_pylist()
            score = 1 / (1 + np.exp(-np.clip(_features(texts, compressors) @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])
    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
