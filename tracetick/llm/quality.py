"""Text quality by compression.

One zstandard dictionary is trained on good texts and one on bad ones. A text
is compressed with each; the dictionary that knows its wording saves more
bytes. The difference of both sizes, relative to their sum, becomes the
probability of good quality by a logistic calibration, which also takes how far
the text compresses at all, as endless repetition shrinks under any dictionary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracetick.llm.texts import map_texts

#: Texts are compressed in blocks, as a long text soon compresses by its own wording.
BLOCK = 1024
DICTIONARY_BYTES = 112_640


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def _dictionary(texts: list[str]) -> bytes:
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too few texts to train on: they serve as they are
        return b"\n".join(blocks)[:DICTIONARY_BYTES]


@lru_cache(maxsize=2)
def _measure(good: bytes, bad: bytes) -> Callable[[str], tuple[float, ...]]:
    packers = []
    for content in (good, bad):
        if len(content) < 8:  # zstandard takes no shorter dictionary
            packers.append(zstandard.ZstdCompressor(level=1).compress)
            continue
        known = zstandard.ZstdCompressionDict(content)
        known.precompute_compress(level=1)
        packers.append(zstandard.ZstdCompressor(dict_data=known, write_dict_id=False).compress)

    def measure(text: str) -> tuple[float, ...]:
        blocks = _blocks(text)
        by_good, by_bad = (sum(len(pack(b)) for b in blocks) for pack in packers)
        difference = (by_bad - by_good) / max(by_bad + by_good, 1)
        return 1.0, 10 * difference, min(1.0, by_good / sum(map(len, blocks))) if blocks else 1.0

    return measure


def _score(model: QualityModel, text: str) -> float:
    z = float(np.dot(model.weights, _measure(model.good, model.bad)(text)))
    return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _calibrate(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a slight pull towards 0."""
    w, pull = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - pull @ w
        w = w + np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + pull, slope)
    return tuple(map(float, w))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> QualityModel:
    """Learn from ``docs`` and their ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample_rows`` documents of either label, taken by a hash of their
    id, are read whole by the driver.
    Half of them make the dictionaries, the others the calibration, weighted by
    how common their label is. Labels that are NULL or have no document count
    for nothing; without documents of both labels every score is 0.5.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    common = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(sample_rows) for q in (0, 1)]
    # At most 2 * sample_rows rows of two numbers, so a broadcast is safe.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sample.select("quality", order.alias("h"), "text").collect()
    rows = sorted((r["h"], r["quality"], r["text"] or "") for r in rows)
    texts = {q: [t for _, label, t in rows if label == q] for q in (0, 1)}
    if not texts[0] or not texts[1]:
        return QualityModel(b"", b"", (0.0, 0.0, 0.0))
    good, bad = (_dictionary(texts[q][::2]) for q in (1, 0))
    measure = _measure(good, bad)
    held = [(measure(t), q, common[q] / len(texts[q])) for q in (0, 1) for t in texts[q][1::2] or texts[q]]
    x, y, weight = (np.array(v, float) for v in zip(*held))
    return QualityModel(good, bad, _calibrate(x, y, weight))


def quality_scores(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """The documents (or their ``keep`` columns) with ``score``: 0 to 1, higher for better texts.

    Only the text counts, all of it. NULL and empty texts get the score of a
    text that tells nothing. Equal texts score the same.
    """
    return map_texts(docs, "score double", lambda: lambda text: (_score(model, text),), keep=keep)
