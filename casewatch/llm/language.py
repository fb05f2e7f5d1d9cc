"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines, one for each pair of classes, over hashed
three-byte sequences.  Separating the families first leaves the second step with only the
languages that are easily confused.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.samples import balanced_sample
from casewatch.llm.text_bytes import Chunk, fold_case, text_chunks

SAMPLE_ROWS = 6000  # labelled texts that a model is fitted on, at most about this many
FEATURES = 2048
UNDETERMINED = "und"

# families of common languages; a language that is not listed is its own family
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}


def _trigrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The hashed trigram at each byte, and each row's range of them.

    A row's last two positions take in what follows it; a row of under three bytes has none.
    """
    data = np.concatenate([fold_case(chunk.data), np.zeros(2, np.uint8)]).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (grams * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64), chunk.limits


def _row_sums(values: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Sums over each row's trigrams, leaving out the two that cross its end."""
    total = np.zeros((len(values) + 1, values.shape[1]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[np.maximum(limits[1:] - 2, limits[:-1])] - total[limits[:-1]]


def _frequencies(texts: pa.Array) -> np.ndarray:
    """Each text's trigram frequencies, as rows of FEATURES numbers."""
    out = []
    for chunk in text_chunks(texts):
        grams, limits = _trigrams(chunk)
        for first, last in zip(limits[:-1], limits[1:]):
            counts = np.bincount(grams[first : max(first, last - 2)], minlength=FEATURES)
            out.append(counts / max(1, counts.sum()))
    return np.array(out, np.float32).reshape(-1, FEATURES)


def _fit_pair(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear SVM (squared hinge loss), by accelerated descent."""
    w = np.zeros(x.shape[1] + 1, np.float32)
    ahead = w.copy()
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    step = 1 / (2 * float(share @ (x * x).sum(axis=1)) + 2)
    for t in range(300):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * share * y
        gradient = np.append(-2 * (slack @ x), -2 * slack.sum()) + 1e-4 * np.append(ahead[:-1], 0)
        new = (ahead - step * gradient).astype(np.float32)
        ahead = new + np.float32(t / (t + 3)) * (new - w)
        w = new
    return w


class LanguageModel:
    """Pairwise machines for families and for the languages of each family."""

    def __init__(self, texts: pa.Array, languages: list[str], families: dict[str, str] = FAMILIES):
        x = _frequencies(texts)
        self.names = sorted(set(languages))
        family_of = [families.get(name, name) for name in self.names]
        self.families = sorted(set(family_of))
        self.family_of = np.array([self.families.index(f) for f in family_of], int)
        labels = np.array([self.names.index(name) for name in languages], int)
        spread = np.sqrt((x * x).mean(axis=0)) + 1e-5 if len(x) else np.ones(FEATURES, np.float32)
        x = (x / spread).astype(np.float32) / np.float32(np.sqrt(FEATURES))
        self.pairs, weights = [], []  # (is a family pair, first class, second class)
        for level, classes in ((True, self.family_of[labels] if len(labels) else labels), (False, labels)):
            for a, b in combinations(range(len(self.families if level else self.names)), 2):
                rows = (classes == a) | (classes == b)
                if level or self.family_of[a] == self.family_of[b]:
                    w = _fit_pair(x[rows], np.where(classes[rows] == a, 1, -1).astype(np.float32))
                    self.pairs.append((level, a, b))
                    weights.append(np.append(w[:-1] / spread / np.sqrt(FEATURES), w[-1]))
        self.weights = np.array(weights, np.float32).reshape(-1, FEATURES + 1).T

    def _vote(self, level: bool, margins: np.ndarray, classes: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the largest summed margins, and how sure its closest contest is."""
        votes = np.where(allowed, 0.0, -np.inf)
        for k, (own, a, b) in enumerate(self.pairs):
            if own == level:
                votes[:, a] += np.clip(margins[:, k], -1, 1)
                votes[:, b] -= np.clip(margins[:, k], -1, 1)
        best = votes.argmax(axis=1)
        sure = np.ones(len(margins))
        for k, (own, a, b) in enumerate(self.pairs):
            if own == level:
                margin = np.where(best == a, margins[:, k], np.where(best == b, -margins[:, k], np.inf))
                sure = np.minimum(sure, 1 / (1 + np.exp(-3 * np.clip(margin, -9, 9))))
        return best, sure

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each whole text, the number of its language in ``names``, and a score."""
        languages, scores = [np.zeros(0, int)], [np.zeros(0)]
        for chunk in text_chunks(texts):
            grams, limits = _trigrams(chunk)
            counts = np.maximum(np.diff(limits) - 2, 1)[:, None]
            margins = _row_sums(self.weights[:-1][grams], limits) / counts + self.weights[-1]
            n = len(margins)
            family, sure = self._vote(True, margins, len(self.families), np.ones((n, len(self.families)), bool))
            language, within = self._vote(False, margins, len(self.names), self.family_of[None, :] == family[:, None])
            languages.append(language)
            scores.append(sure * within)
        return np.concatenate(languages), np.concatenate(scores)


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text_col: str = "text", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most about ``rows`` rows that have text and a language."""
    sample = balanced_sample(labelled.filter(F.col(text_col).isNotNull()), key, lang_col, rows)
    table = sample.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).toArrow()
    return LanguageModel(table["text"], table["lang"].to_pylist())


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return text.isNotNull() & text.rlike(r"\p{L}")


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` for a text column.

    Null and texts without any letter are ``und`` with score 0, as is every text if the
    model has seen no language.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        if not model.names:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))], names=["lang", "score"])
        languages, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(model.names).take(pa.array(languages)), pa.array(scores)], names=["lang", "score"])

    known = has_letters(text)
    found = predict(text.cast("string"))
    return F.struct(
        F.when(known, found["lang"]).otherwise(UNDETERMINED).alias("lang"),
        F.when(known, found["score"]).otherwise(0.0).alias("score"),
    )
