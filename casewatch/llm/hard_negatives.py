"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products, found by threshold joins.  Anchors and rows meet in blocks.  Within
a pair of blocks, the dimensions are ordered by how much they carry, and

1. the inverted index holds a row only under the dimensions before the point where the norms
   of what is left can no longer reach any anchor's threshold;
2. partial scores are added up dimension by dimension over the index;
3. pairs whose partial score plus the product of the remaining norms stays below the
   threshold are dropped, and the others completed exactly.

Thresholds start high, so that most pairs are dropped early, and are lowered for those
anchors whose windows are not full yet.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import stored

ROW_BLOCK = 4096
ANCHOR_BLOCK = 1024
_ROWS_AT_ONCE = 2048  # bounds the matrix of partial scores
_DIMENSIONS_AT_ONCE = 16
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_FOUND = "anchor_id long, positive_id long, found_id long, score long"


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    lengths = vectors.combine_chunks().value_lengths().to_numpy()
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.concatenate([x.flatten().to_numpy() for x in vectors.chunks])
    return out


def _rest_norms(vectors: np.ndarray) -> np.ndarray:
    """For each vector and p, the norm of its dimensions from p on; the last column is 0."""
    squares = np.cumsum(np.square(vectors[:, ::-1]), axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([squares, np.zeros((len(vectors), 1))], axis=1)) * (1 + 1e-12)


def reaching_pairs(anchors: np.ndarray, rows: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs whose product is at least the anchor's ``low``: anchor, row and score.

    Vectors hold whole numbers; products are exact below 2**53.
    """
    width = anchors.shape[1]
    anchor_rest, row_rest = _rest_norms(anchors), _rest_norms(rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.where(low[:, None] > 0, low[:, None] / anchor_rest, -np.inf).min(axis=0)
    indexed = np.minimum((row_rest >= needed).sum(axis=1), width)
    indexed = np.minimum(-(-indexed // _DIMENSIONS_AT_ONCE) * _DIMENSIONS_AT_ONCE, width)
    order = np.argsort(-indexed, kind="stable")
    rows, row_rest, indexed = rows[order], row_rest[order], indexed[order]
    scores = np.zeros((len(anchors), len(rows)))
    for p in range(0, width, _DIMENSIONS_AT_ONCE):
        n = np.searchsorted(-indexed, -p)  # rows that are indexed beyond p come first
        scores[:, :n] += anchors[:, p : p + _DIMENSIONS_AT_ONCE] @ rows[:n, p : p + _DIMENSIONS_AT_ONCE].T
    possible = scores + anchor_rest[:, indexed] * row_rest[np.arange(len(rows)), indexed] >= low[:, None]
    possible &= indexed > 0
    for p in np.unique(indexed[indexed < width]):
        open_rows = np.flatnonzero((indexed == p) & possible.any(axis=0))
        scores[:, open_rows] += anchors[:, p:] @ rows[open_rows, p:].T
    i, j = np.nonzero(possible & (scores >= low[:, None]))
    return i, order[j], scores[i, j]


def _first_per_group(groups: np.ndarray, keep: int) -> np.ndarray:
    """Which entries are among the first ``keep`` of their run of equal groups."""
    if not len(groups):
        return np.zeros(0, bool)
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < keep


def _scan(keep: int, same_label: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each window of a block of anchors, the first ``keep`` matches in a block of rows."""

    def scan(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "found_id": [], "score": []}
        if len(anchors) and len(rows):
            width = max(max(t["vector"].combine_chunks().value_lengths().to_numpy().max() for t in (anchors, rows)), 1)
            left, right = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
            heavy_first = np.argsort(-np.square(right).sum(axis=0), kind="stable")
            left, right = left[:, heavy_first], right[:, heavy_first]
            anchor_ids, row_ids = anchors["anchor_id"].to_numpy(), rows["row_id"].to_numpy()
            anchor_labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
            windows = anchors["windows"].to_pylist()
            low = np.array([min(w["low"] for w in own) for own in windows], float)
            for start in range(0, len(right), _ROWS_AT_ONCE):
                i, j, score = reaching_pairs(left, right[start : start + _ROWS_AT_ONCE], low)
                j = j + start
                wanted = (anchor_labels[i] == row_labels[j]) == same_label
                wanted &= anchor_ids[i] != row_ids[j]
                i, j, score = i[wanted], j[wanted], score[wanted]
                order = np.lexsort((row_ids[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                for k in range(max(map(len, windows))):
                    of = lambda name, none: np.array([w[k][name] if k < len(w) else none for w in windows])
                    inside = np.flatnonzero((score >= of("low", _HIGHEST)[i]) & (score <= of("high", _LOWEST)[i]))
                    inside = inside[_first_per_group(i[inside], keep)]
                    found["anchor_id"].append(anchor_ids[i[inside]])
                    found["positive_id"].append(of("positive_id", 0)[i[inside]])
                    found["found_id"].append(row_ids[j[inside]])
                    found["score"].append(score[inside].astype(np.int64))
        return pa.table({name: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), pa.int64()) for name, parts in found.items()})

    return scan


def _filled(windows: DataFrame, anchors: DataFrame, rows: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The first ``keep`` rows of each window by score, then id: (anchor_id, positive_id,
    found_id, score, rank).

    Windows have anchor_id, positive_id, high, and ``lows``, the thresholds to try in turn.
    """
    row_blocks, anchor_blocks = -(-rows.count() // ROW_BLOCK), -(-anchors.count() // ANCHOR_BLOCK)
    block = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    if not row_blocks or not anchor_blocks:
        return windows.sparkSession.createDataFrame([], f"{_FOUND}, rank int")
    dealt = rows.withColumn("row_block", block("row_id", row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    done, step = [], 0
    while not windows.isEmpty():
        low = F.element_at("lows", F.least(F.lit(step + 1), F.size("lows")))
        own = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", low.alias("low"), "high")).alias("windows"))
        asking = anchors.join(own, "anchor_id").withColumn("anchor_block", block("anchor_id", anchor_blocks)).withColumn("row_block", every(row_blocks))
        keys = ["row_block", "anchor_block"]
        found = asking.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(_scan(keep, same_label), _FOUND)
        found = stored(found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= keep), "window-matches")
        step += 1
        # a window is settled once it is full, or has been tried with its last threshold
        full = found.filter(F.col("rank") == keep).select("anchor_id", "positive_id")
        waiting = stored(windows.join(full, ["anchor_id", "positive_id"], "left_anti").filter(F.size("lows") > step), "open-windows")
        done.append(found.join(waiting, ["anchor_id", "positive_id"], "left_anti"))
        windows = waiting
    return reduce(DataFrame.unionByName, done) if done else windows.sparkSession.createDataFrame([], f"{_FOUND}, rank int")


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    low_percent: int = 30,
    high_percent: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    An anchor's positives are the ``positives`` other rows of its label that score highest.
    Its negatives for one of them are the ``negatives`` highest-scoring rows of other labels
    that score between ``low_percent`` and ``high_percent`` of the positive.  Equal scores
    go by the smaller id.  Both tables hold unique long ids, long labels and vectors of whole
    numbers; rows with a null in any of them take no part, and an empty table gives no rows.
    """

    def prepared(table: DataFrame, name: str) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        table = table.select(F.col(id_col).cast("long").alias(name), F.col(label_col).cast("long").alias("label"), vector.alias("vector"))
        return stored(table.filter(F.col(name).isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", F.isnull)), "vectors")

    rows, anchors = prepared(rows, "row_id"), prepared(anchors, "anchor_id")
    length = lambda: F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usual = rows.agg(F.avg(length())).first()[0] or 0.0
    highest = (length() * F.lit(usual)).cast("long")  # about the score of a row that points the same way
    lows = F.array(F.floor(highest / 2), F.floor(highest / 4), F.lit(_LOWEST))
    start = anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), F.lit(_HIGHEST).alias("high"), lows.alias("lows"))
    best = _filled(start, anchors, rows, positives, same_label=True)
    best = stored(best.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    bound = lambda percent: F.col("positive_score") * percent
    high, low = F.floor(bound(high_percent) / 100), F.ceil(bound(low_percent) / 100)
    windows = best.filter("positive_score >= 0").select("anchor_id", "positive_id", high.alias("high"), F.array(F.ceil((low + high) / 2), low).alias("lows"))
    found = _filled(windows, anchors, rows, negatives, same_label=False)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
