"""A text's scores depend on that text alone, not on the rows around it."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from casewatch.llm.language import fit_language_model, language_of
from casewatch.llm.quality import QualityModel
from casewatch.llm.toxicity import fit_toxicity_model, toxicity_of


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, some of them empty or shorter than the features."""
    rng = random.Random(8)
    words = ["the", "der", "und", "and", "vil", "best", "é", "漢字", "a", "x"]
    return ["", "a", "é", "ab", None, "abc"] + [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(120)]


def test_quality(texts):
    model = QualityModel(pa.array(texts), np.arange(len(texts)) % 2)
    scores = model.score(pa.array(texts))
    assert np.allclose(scores[::-1], model.score(pa.array(texts[::-1])))
    assert np.allclose(scores, [model.score(pa.array([text], pa.string()))[0] for text in texts])


def test_language_and_toxicity(spark, texts):
    docs = spark.createDataFrame([(i, text, ("en", "de")[i % 2]) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    languages = fit_language_model(docs)
    toxicity = fit_toxicity_model(docs, labels, languages)

    def scored(table):
        found = table.select("doc_id", language_of(F.col("text"), languages), toxicity_of(F.col("text"), toxicity)).collect()
        return {r[0]: [r[1].lang == "en", r[1].score, r[2]] for r in found}

    one_task = docs.coalesce(1)
    expected = scored(one_task.orderBy("doc_id"))
    for found in (scored(one_task.orderBy(F.desc("doc_id"))), scored(docs.repartition(60))):
        assert all(found[i] == pytest.approx(expected[i], abs=1e-4) for i in expected)
