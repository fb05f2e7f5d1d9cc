"""Collocations against a plain-Python count, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from casewatch.llm import collocations as module
from casewatch.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, words string, a string, rank string, range string"


def counted_plainly(rows, longest, least, top=2000):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(fold)):
            words = re.findall("[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * count[p[i : i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return out


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "is", "a", "the", "city", "é", "漢字", "x\x00y", "..", "of", "off"]
    rows = [(None, "en"), ("", "en"), (" \t\n", None), ("!?", "aa"), ("one", "bb")]
    rows += [(" ".join(rng.choices(words, k=rng.randrange(30))).replace(" a ", rng.choice([" a ", ", a\t", "\ra "])), rng.choice(["en", "en", "en", "fr", None])) for _ in range(300)]
    return rows + [("new york city", "en")] * 40


def found_rows(spark, rows, **more):
    docs = spark.createDataFrame([(i, text, lang, "w", "a", "r", "x") for i, (text, lang) in enumerate(rows)], SCHEMA)
    return {tuple(r) for r in collocations(docs, **more).collect()}


def test_equals_a_plain_count(spark):
    rows = made_up_rows()
    assert found_rows(spark, rows) == counted_plainly(rows, 3, 10)


def test_longer_phrases_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_BYTES", 500)
    rows = made_up_rows()
    assert found_rows(spark, rows, longest=4, least=3, top=50) == counted_plainly(rows, 4, 3, 50)


def test_nothing_to_count(spark):
    assert found_rows(spark, []) == set()
    assert found_rows(spark, [(None, None), ("", "en")]) == set()


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, left, right = 4 * 10**12 + 1, 5 * 10**12, 6 * 10**12 + 7
    table = spark.createDataFrame([("en", ["x", "y"], a, 10**14, [left], [right])], "lang string, words array<string>, a long, n long, lefts array<long>, rights array<long>")
    monkeypatch.setattr(module, "phrase_counts", lambda *_: table)
    assert collocations(table).first().score == 1000000 * a * a // (left * right)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(module, "CHUNK_BYTES", 40)
    text = "a b c. d e, " * 9 + "word " * 30 + "; end of it"
    batch = pa.record_batch([pa.array([text, "short", None]), pa.array(["en", "fr", "fr"])], names=["text", "lang"])
    parts = [(data.tobytes(), limits, langs.to_pylist()) for data, limits, langs in module._texts(batch)]
    own = [data for data, _, langs in parts if langs == ["en"]]
    assert b"".join(own).decode() == text and len(own) > 3
    assert all(data.endswith((b".", b",", b";", b" ")) for data in own[:-1])
    assert sum(map(len, own)) + len("short") == sum(int(np.diff(limits).sum()) for _, limits, _ in parts)
