"""SimHash fingerprints against a plain-Python version, and their search against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from casewatch.llm.fingerprints import BUCKETS, TOP_WEIGHT, fingerprints, likeness, near_fingerprints, term_weights

SCHEMA = "doc_id long, text string, term string, bucket string, at string, word string"
TEXTS = [None, "", "!!!", "?!?", "a", "A", "a b", "É é 漢字", "x\x00y", "the cat sat on the mat", "The cat, sat on the mat!", "the " * 500 + "end"]


def voted_plainly(text, weights):
    text = text or ""
    hashed = lambda word: xxhash.xxh64(word.encode(), seed=42).intdigest()
    terms = [hashed(w) for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) if w] or [hashed(text)]
    votes = [0] * 64
    for term in terms:
        weight = weights.get((term - (term >> 63 << 64)) % BUCKETS, TOP_WEIGHT)
        for i in range(64):
            votes[i] += weight if term >> i & 1 else -weight
    value = sum(1 << i for i, vote in enumerate(votes) if vote > 0)
    return value - (value >> 63 << 64)


def make_docs(spark, texts):
    return spark.createDataFrame([(i if i % 7 else None, text, "t", "b", "a", "w") for i, text in enumerate(texts)], SCHEMA)


def test_equals_a_plain_vote(spark):
    rng = random.Random(2)
    texts = TEXTS + [" ".join(rng.choices(["ka", "lo", "mi", "né", "su", "ra"], k=rng.randrange(1, 60))) for _ in range(40)] + TEXTS
    docs = make_docs(spark, texts)
    weights = term_weights(docs)
    known = {r.bucket: r.weight for r in weights.collect()}
    assert min(known.values()) < TOP_WEIGHT  # frequent words count less
    found = fingerprints(docs, weights).collect()
    expected = [(i if i % 7 else None, voted_plainly(text, known)) for i, text in enumerate(texts)]
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_weights_of_another_corpus_and_no_rows(spark):
    docs = make_docs(spark, TEXTS)
    none = term_weights(docs.limit(0))
    assert none.count() == 0 and fingerprints(docs.limit(0), none).count() == 0
    assert {r.fingerprint for r in fingerprints(docs, none).collect()} == {voted_plainly(text, {}) for text in TEXTS}


def test_finds_all_fingerprints_within_the_radius(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(30)] + [0, (1 << 64) - 1]
    values = base + [x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 7))) for x in base for _ in range(12)]
    signed = [x - (x >> 63 << 64) for x in values]
    table = spark.createDataFrame([(x, "k") for x in signed + signed[:5] + [None]], "fingerprint long, near string")
    for radius in (0, 3, 5):
        found = near_fingerprints(table.filter("fingerprint % 3 = 0"), table, radius).collect()
        expected = {(a, b, ((a ^ b) & (1 << 64) - 1).bit_count()) for a in set(signed) if a % 3 == 0 for b in set(signed)}
        assert len(found) == len(set(found)) and set(map(tuple, found)) == {x for x in expected if x[2] <= radius}


def test_similar_texts_are_more_alike(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=300)
    texts = [" ".join(base), " ".join(base[:290] + rng.choices(words, k=10)), " ".join(rng.choices(words, k=300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = fingerprints(docs, term_weights(docs))
    first = found.filter("doc_id = 0").select(F.col("fingerprint").alias("first"))
    alike = dict(found.join(first).select("doc_id", likeness(F.col("fingerprint"), F.col("first"))).collect())
    assert alike[0] == 1 and alike[1] > 0.85 and alike[2] < 0.75
