"""Hard negatives against a search over all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from casewatch.llm import hard_negatives as module
from casewatch.llm.hard_negatives import hard_negatives, reaching_pairs

SCHEMA = "vec_id long, vector array<long>, label int, row_id string, windows string, score string"


def mined_plainly(rows, anchors, positives=5, negatives=10):
    rows = [r for r in rows if None not in (r[0], r[1], r[2]) and None not in r[1]]
    width = max((len(r[1]) for r in rows), default=0)
    vectors = {r[0]: list(r[1]) + [0] * (width - len(r[1])) for r in rows}
    labels = {r[0]: r[2] for r in rows}
    out = set()
    for a in filter(anchors, vectors):
        score = {i: sum(x * y for x, y in zip(vectors[a], v)) for i, v in vectors.items()}
        order = sorted(vectors, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:positives]:
            hard = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(hard[:negatives], 1)}
    return out


def made_up_rows(n=700, width=20):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 40, (4, width))
    rows = [(i, np.floor(centres[rng.integers(4)] + rng.normal(0, 30, width)).astype(int).tolist(), int(rng.integers(4))) for i in range(n)]
    rows += [(n + i, rows[3][1], i % 3) for i in range(40)]  # one vector many times
    rows += [(n + 50, [0] * width, 1), (n + 51, [5, 7], 2), (n + 52, [], 2), (n + 53, None, 1), (n + 54, [1] * width, None), (n + 55, [None, 3], 1), (None, [1], 1)]
    return rows


def found_rows(spark, rows, anchors):
    table = spark.createDataFrame([(*row, "r", "w", "s") for row in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives(table, table.filter(anchors)).collect()]


@pytest.mark.parametrize("blocks", [(4096, 1024), (100, 3)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[1])
    rows = made_up_rows()
    found = found_rows(spark, rows, "vec_id % 50 = 0")
    assert len(found) == len(set(found))
    assert set(found) == mined_plainly(rows, lambda i: i % 50 == 0)


def test_no_rows_or_no_anchors(spark):
    assert found_rows(spark, [], "vec_id = 0") == []
    assert found_rows(spark, made_up_rows(20), "vec_id < 0") == []
    assert found_rows(spark, [(0, [1, 2], 1)], "vec_id = 0") == []


def test_pruning_loses_no_pair():
    rng = np.random.default_rng(1)
    anchors = np.floor(rng.normal(0, 50, (30, 50)) * np.linspace(3, 0, 50))
    rows = np.floor(rng.normal(0, 50, (200, 50)) * np.linspace(3, 0, 50) * rng.random((200, 1)))
    products = anchors @ rows.T
    for share in (99, 90, 50, 0):
        low = np.percentile(products, share, axis=1)
        i, j, score = reaching_pairs(anchors, rows, low)
        assert set(zip(i, j, score)) == {(a, b, products[a, b]) for a, b in zip(*np.nonzero(products >= low[:, None]))}
