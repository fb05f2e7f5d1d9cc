"""Text quality by supervised subword embeddings.

A text is the average of learned vectors, one for each of its words and character
sequences, found by hash.  A softmax layer turns that average into a class.  Both are
trained together by stochastic gradient descent in numpy on a bounded sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.samples import balanced_sample
from casewatch.llm.text_bytes import Chunk, split_words, text_chunks

SAMPLE_ROWS = 6000  # labelled texts that a model is fitted on, at most about this many
BUCKETS = 1 << 16
DIMENSIONS = 10
EPOCHS = 4
_TEXT_START = np.uint64(0x9E3779B97F4A7C15)


def _features(chunk: Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash buckets of words, word pairs and four-byte sequences, each with row ranges.

    The hashes of a pair cancel out if its words are equal, so all repetition shares one
    bucket, whatever word repeats.  Nothing crosses from one text into the next: a text's
    first word pairs with a fixed mark, and its last byte sequences end in zeros.
    """
    words = split_words(chunk, fold=False)
    before = np.concatenate([words.hashes[:1], words.hashes[:-1]])
    before[words.limits[:-1][np.diff(words.limits) > 0]] = _TEXT_START
    grams = chunk.data.astype(np.uint32)
    for k in range(1, 4):
        later = np.concatenate([chunk.data[k:], np.zeros(k, np.uint8)])[: len(grams)].astype(np.uint32)
        beyond = (chunk.limits[1:, None] - np.arange(1, k + 1)).ravel()
        later[beyond[beyond >= 0]] = 0
        grams |= later << np.uint32(8 * k)
    half, quarter = np.uint32(BUCKETS // 2), np.uint64(BUCKETS // 4)
    pairs = (words.hashes ^ before) % quarter + quarter
    grams = (grams * np.uint32(0x9E3779B1) >> np.uint32(16)) % half + half
    return [((words.hashes % quarter).astype(np.int64), words.limits), (pairs.astype(np.int64), words.limits), (grams.astype(np.int64), chunk.limits)]


class QualityModel:
    """Bucket vectors and the softmax layer over their average."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        layer = rng.normal(0, 0.1, (2, DIMENSIONS)).astype(np.float32)
        rows = []
        for chunk in text_chunks(texts):
            parts = _features(chunk)
            for i in range(len(chunk.limits) - 1):
                ids, counts = np.unique(np.concatenate([x[limits[i] : limits[i + 1]] for x, limits in parts]), return_counts=True)
                rows.append((ids.astype(np.int32), (counts / max(1, counts.sum())).astype(np.float32)))
        steps = EPOCHS * len(rows)
        weight = len(labels) / (2 * np.maximum(1, np.bincount(labels, minlength=2))) if len(labels) else np.ones(2)
        for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)]) if rows else []):
            ids, share = rows[i]
            mean = share @ vectors[ids]
            logits = layer @ mean
            p = np.exp(logits - logits.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            error *= np.float32(weight[labels[i]])
            rate = np.float32(0.5 * (1 - step / steps))
            back = error @ layer
            layer -= rate * np.outer(error, mean)
            # the average spreads the gradient thin, so vectors take larger steps
            vectors[ids] -= rate * 20 * share[:, None] * back
        # two classes need only the difference of their logits, which is linear
        self.values = (vectors @ (layer[1] - layer[0])).astype(np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 for each whole text; 0.5 for an empty one."""
        out = [np.zeros(0)]
        for chunk in text_chunks(texts):
            total, counts = 0.0, 0
            for ids, limits in _features(chunk):
                sums = np.concatenate(([0.0], np.cumsum(self.values[ids], dtype=np.float64)))
                total, counts = total + sums[limits[1:]] - sums[limits[:-1]], counts + np.diff(limits)
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(counts, 1), -30, 30))))
        return np.concatenate(out)


def fit_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text_col: str = "text", label_col: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most about ``rows`` documents with a label of 0 or 1."""
    chosen = balanced_sample(labels.select(key, label_col).filter(F.col(label_col).isin(0, 1)), key, label_col, rows)
    texts = docs.select(key, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), key)
    table = texts.select("text", F.col(label_col).cast("int").alias("label")).toArrow()
    return QualityModel(table["text"], table["label"].to_numpy())


def quality_of(text: Column, model: QualityModel) -> Column:
    """The model's probability that a text column's whole texts have label 1; null is empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text.cast("string"))
