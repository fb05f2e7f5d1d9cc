"""Toxicity by a convolutional text classifier, trained in numpy.

Each word is the sum of hashed embeddings: one of the whole word and two of its first
letters, so that unseen forms of a known word are recognised.  Filters one, two and three
words wide slide over the text, each keeps its strongest answer, and a logistic layer
weighs them.  A text's language, as predicted from the text itself, then shifts the score
so that 0.5 is the best threshold for that language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.language import LanguageModel
from casewatch.llm.samples import balanced_sample
from casewatch.llm.text_bytes import Chunk, hash_spans, split_words, text_chunks

SAMPLE_ROWS = 8000  # labelled texts that a model is fitted on, at most about this many
BUCKETS = 1 << 15
DIMENSIONS = 6
FILTERS = 6
WIDTHS = (1, 2, 3)
EPOCHS = 4
_PREFIXES = (4, 5)  # bytes


def _word_ids(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """For each word its three buckets (word, shorter and longer beginning); row ranges."""
    words = split_words(chunk)
    parts = [words.hashes] + [hash_spans(chunk.data, words.starts, np.minimum(words.starts + k, words.ends)) + np.uint64(k) for k in _PREFIXES]
    ids = np.stack(parts, axis=1) % np.uint64(BUCKETS)
    return ids.astype(np.int32), words.limits


class ToxicityModel:
    """Embeddings, filters, the logistic layer, and a shift for each language."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, language: LanguageModel, seed: int = 1):
        self.language = language
        rows = []
        for chunk in text_chunks(texts):
            ids, limits = _word_ids(chunk)
            rows += [ids[a:b] for a, b in zip(limits[:-1], limits[1:])]
        order = np.random.default_rng(seed).permutation(len(rows))
        held = np.zeros(len(rows), bool)
        held[order[: len(rows) // 4]] = True
        self._train([r for r, h in zip(rows, held) if not h], labels[~held], seed)
        self.shifts = np.zeros(max(1, len(language.names)))
        if held.any() and language.names:
            self._calibrate(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, labels, held)

    def _train(self, rows: list[np.ndarray], labels: np.ndarray, seed: int) -> None:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        filters = [rng.normal(0, 0.3, (k, DIMENSIONS, FILTERS)).astype(np.float32) for k in WIDTHS]
        # the first dimension starts from how much more often a bucket occurs in class 1
        seen, positive = np.zeros(BUCKETS), np.zeros(BUCKETS)
        for ids, label in zip(rows, labels):
            there = np.unique(ids)
            seen[there] += 1
            positive[there] += label
        base = max(1e-3, float(labels.mean())) if len(labels) else 0.5
        vectors[:, 0] = np.log((positive + 8 * base) / (seen + 8) / base)
        for f in filters:
            f[:, 0, 0] = 1
        out = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        bias = np.float32(-1)
        order = np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)]) if rows else []
        for step, i in enumerate(order):
            ids = rows[i]
            words = vectors[ids].sum(axis=1)
            tops, places = [], []
            for k, f in zip(WIDTHS, filters):
                n = len(words) - k + 1
                if n < 1:  # the text is too short for this filter, which answers 0, as in scoring
                    places.append(np.zeros(FILTERS, np.int64))
                    tops.append(np.zeros(FILTERS, np.float32))
                    continue
                answers = sum(words[j : j + n] @ f[j] for j in range(k))
                places.append(answers.argmax(axis=0))
                tops.append(answers[places[-1], np.arange(FILTERS)])
            pooled = np.maximum(np.concatenate(tops), 0)
            error = np.float32(1 / (1 + np.exp(-np.clip(pooled @ out + bias, -30, 30))) - labels[i])
            rate = np.float32(0.05 * (1 - step / len(order)))
            back = (error * out * (pooled > 0)).reshape(len(WIDTHS), FILTERS)
            out -= rate * error * pooled
            bias -= rate * error
            for k, f, at, g in zip(WIDTHS, filters, places, back):
                if len(words) < k:
                    continue
                for j in range(k):
                    own = words[at + j]
                    change = rate * (g[:, None] * f[j].T)
                    f[j] -= rate * (own * g[:, None]).T
                    np.subtract.at(vectors, ids[at + j], change[:, None, :])
        self.out, self.bias = out, bias
        # one table a filter position: what each bucket adds to every filter there
        self.tables = [[(vectors @ f[j]).astype(np.float32) for j in range(len(f))] for f in filters]

    def _logits(self, texts: pa.Array) -> np.ndarray:
        result = [np.zeros(0)]
        for chunk in text_chunks(texts):
            ids, limits = _word_ids(chunk)
            counts = np.diff(limits)
            pooled = np.zeros((len(counts), len(WIDTHS) * FILTERS), np.float32)
            for w, (k, tables) in enumerate(zip(WIDTHS, self.tables)):
                full = counts >= k
                if not full.any():
                    continue
                answers = np.zeros((len(ids) + 1, FILTERS), np.float32)
                for j, table in enumerate(tables):
                    for part in range(ids.shape[1]):
                        answers[: len(ids) - j] += table[ids[j:, part]]
                for back in range(1, k):  # windows that would cross into the next text
                    answers[limits[1:][full] - back] = 0
                ranges = np.stack([limits[:-1][full], limits[1:][full]], axis=1).ravel()
                pooled[full, w * FILTERS : (w + 1) * FILTERS] = np.maximum.reduceat(answers, ranges, axis=0)[::2]
            result.append(np.maximum(pooled, 0) @ self.out + self.bias)
        return np.concatenate(result)

    def _calibrate(self, texts: pa.Array, labels: np.ndarray, held: np.ndarray) -> None:
        """Per predicted language, the logit that best separates texts left out of training."""
        own = texts.filter(pa.array(held))
        logits, truth = self._logits(own), labels[held]
        languages = self.language.predict(own)[0]
        for language in range(len(self.language.names)):
            at = languages == language
            order = np.argsort(logits[at])
            sorted_logits, sorted_truth = logits[at][order], truth[at][order]
            if 0 < sorted_truth.sum() < len(sorted_truth):
                missed = np.concatenate(([0], np.cumsum(sorted_truth))) / sorted_truth.sum()
                false = 1 - np.concatenate(([0], np.cumsum(1 - sorted_truth))) / (1 - sorted_truth).sum()
                # clean texts are the large majority, so false alarms weigh more
                costs = missed + 5 * false
                best = np.flatnonzero(costs == costs.min())
                cut = best[len(best) // 2]
                limits = np.concatenate(([sorted_logits[0] - 1], sorted_logits, [sorted_logits[-1] + 1]))
                self.shifts[language] = (limits[cut] + limits[cut + 1]) / 2

    def score(self, texts: pa.Array) -> np.ndarray:
        """A number from 0 to 1 for each whole text, higher for label 1."""
        logits = self._logits(texts)
        if self.language.names:
            logits = logits - self.shifts[self.language.predict(texts)[0]]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, language: LanguageModel, key: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most about ``rows`` documents with a label of 0 or 1."""
    chosen = balanced_sample(labels.select(key, label_col).filter(F.col(label_col).isin(0, 1)), key, label_col, rows)
    texts = docs.select(key, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), key)
    table = texts.select("text", F.col(label_col).cast("int").alias("label")).toArrow()
    return ToxicityModel(table["text"], table["label"].to_numpy(), language)


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The model's score for a text column's whole texts; null is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text.cast("string"))
