"""Exact Jaccard self-join of documents on word shingles, as connected components.

Two documents link when 100 * |A & B| >= 75 * |A | B| over their sets of five-word
shingles.  The join never compares all pairs:

1. Tasks hash the shingles of whole texts and send them, packed as byte arrays, to hash
   buckets.  Each bucket marks the shingles that occur again elsewhere.  A document with
   fewer repeated shingles than a link needs can link with nothing and leaves the join.
2. What is left is one row for each distinct set (a *node*).  Its repeated shingles are
   ordered by how many nodes hold them, rarest first.
3. Prefix filter with several matches: if two sets share ``o`` shingles, the first
   ``size - o + m`` of each, in the common order, share at least ``m``.  Each node picks
   the ``m`` whose longer prefix is worth its cost, by an estimate of the candidates it
   leaves, and candidates must share the smaller ``m`` of the two.
4. Within a group of near copies, every node is first compared with one central node.
   Afterwards only pairs that are not yet in one component are compared, so a large group
   costs about one comparison a member instead of one a pair, and no link is lost.

A shingle that thousands of texts share is reduced inside each task before the shuffle:
two references tell its bucket that it repeats, and the others pass it by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.components import connected_components
from casewatch.llm.storage import stored, task_count
from casewatch.llm.text_bytes import mix, shingles, split_words, text_chunks

SHINGLE_WORDS = 5
MIN_PERCENT = 75  # of the union, for a link

_FLUSH_SHINGLES = 2_000_000
_FLUSH_ROWS = 65_000  # row numbers within a flush take two bytes
_FREQUENT = 16  # references within a flush from which a shingle is known to repeat
_MATCH_CHOICES = (1, 2, 4, 8, 16)
_VERIFY_COST = 30  # cost of comparing two sets, in posting entries

_PACKED = "bucket int, flush long, kind int, low binary, high binary, row binary"


def _needed(size):
    """Shared shingles that a link needs at least, given one set's size."""
    return -(-size * MIN_PERCENT // 100)


def _shingle_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per flush of whole texts: distinct (hash, row) sorted by hash, set sizes, signatures.

    Equal sets have equal signatures; an empty set has signature 0 and size 0.
    """
    hashes, rows, n_rows, n_shingles = [], [], 0, 0
    for chunk in text_chunks(column):
        found, limits = shingles(split_words(chunk), SHINGLE_WORDS)
        texts = len(limits) - 1
        if n_rows and (n_shingles + len(found) > _FLUSH_SHINGLES or n_rows + texts > _FLUSH_ROWS):
            yield _distinct(np.concatenate(hashes), np.concatenate(rows), n_rows)
            hashes, rows, n_rows, n_shingles = [], [], 0, 0
        hashes.append(found)
        rows.append(np.repeat(np.arange(n_rows, n_rows + texts), np.diff(limits)))
        n_rows += texts
        n_shingles += len(found)
    if n_rows:
        yield _distinct(np.concatenate(hashes), np.concatenate(rows), n_rows)


def _distinct(hashes: np.ndarray, rows: np.ndarray, n_rows: int):
    order = np.argsort(hashes, kind="stable")  # rows stay ascending within a hash
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    sizes = np.bincount(rows, minlength=n_rows)
    signatures = np.zeros(n_rows, np.uint64)
    np.add.at(signatures, rows, mix(hashes))
    signatures = np.where(sizes > 0, mix(signatures + sizes.astype(np.uint64)), np.uint64(0))
    return hashes, rows, sizes, signatures


def shingle_signatures(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each document: its id, ``n_shingles``, and ``node``, the signature of its set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(sizes, signs) for _, _, sizes, signs in _shingle_sets(batch.column(1))]
            if sets:
                sizes = np.concatenate([x[0] for x in sets]).astype(np.int64)
                nodes = np.concatenate([x[1] for x in sets]).view(np.int64)
                yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(nodes)], names=names)

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    names = ["doc_id", "n_shingles", "node"]
    return ids.mapInArrow(sign, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long")


def _pack(bucket: int, flush: int, kind: int, values: np.ndarray, rows: np.ndarray) -> tuple:
    """One packed row; of each value the lower 40 bits are kept."""
    low = values.astype(np.uint32).tobytes()
    return bucket, flush, kind, low, (values >> np.uint64(32)).astype(np.uint8).tobytes(), rows.astype(np.uint16).tobytes()


def _unpack(low: bytes, high: bytes) -> np.ndarray:
    return np.frombuffer(low, np.uint32).astype(np.uint64) | np.frombuffer(high, np.uint8).astype(np.uint64) << np.uint64(32)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["bucket", "flush", "kind", "low", "high", "row"]
    columns = zip(*rows) if rows else [[]] * 6
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)


_REFERENCES, _REPEATED, _SETS = 0, 1, 2  # kinds of packed rows


def _scatter(bits: int):
    """Send each distinct (shingle, text) of a task to the shingle's hash bucket."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flush = TaskContext.get().partitionId() << 32
        for batch in batches:
            for hashes, rows, sizes, signatures in _shingle_sets(batch.column(0)):
                flush += 1
                _, firsts = np.unique(signatures, return_index=True)
                once = np.zeros(len(sizes), bool)
                once[firsts] = sizes[firsts] > 0  # copies within the task count once
                hashes, rows = hashes[once[rows]], rows[once[rows]]
                values = hashes >> np.uint64(24 - bits)
                starts = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
                runs = np.diff(np.append(starts, len(values)))
                nth = np.arange(len(values)) - np.repeat(starts, runs)
                passed = (np.repeat(runs, runs) >= _FREQUENT) & (nth >= 2)
                buckets = (values >> np.uint64(40)).astype(np.int64)
                out = [(flush % (1 << bits), flush, _SETS, signatures.tobytes(), sizes.astype(np.uint32).tobytes(), b"")]
                for kind, mask in ((_REFERENCES, ~passed), (_REPEATED, passed)):
                    own, v, r = buckets[mask], values[mask], rows[mask]
                    limits = np.searchsorted(own, np.arange((1 << bits) + 1))
                    for b in np.flatnonzero(np.diff(limits)):
                        at = slice(limits[b], limits[b + 1])
                        out.append(_pack(int(b), flush, kind, v[at], r[at]))
                yield _record_batch(out)

    return send


def _keep_repeated(table: pa.Table) -> pa.Table:
    """Of one bucket's references, those to shingles that occur more than once."""
    rows = table.to_pylist()
    own = [r for r in rows if r["kind"] == _REFERENCES]
    out = [tuple(r.values()) for r in rows if r["kind"] != _REFERENCES]
    if own:
        values = np.concatenate([_unpack(r["low"], r["high"]) for r in own])
        order = np.argsort(values, kind="stable")
        same = np.zeros(len(values) + 1, bool)
        same[1:-1] = values[order][1:] == values[order][:-1]
        repeated = np.zeros(len(values), bool)
        repeated[order] = same[:-1] | same[1:]
        first = 0
        for r in own:
            refs = np.frombuffer(r["row"], np.uint16)
            mask = repeated[first : first + len(refs)]
            if mask.any():
                out.append(_pack(r["bucket"], r["flush"], _REPEATED, values[first : first + len(refs)][mask], refs[mask]))
            first += len(refs)
    return pa.Table.from_batches([_record_batch(out)])


def _gather(table: pa.Table) -> pa.Table:
    """Of one flush, the sets with enough repeated shingles for a link, and those shingles."""
    rows = table.to_pylist()
    sets = next(r for r in rows if r["kind"] == _SETS)
    signatures = np.frombuffer(sets["low"], np.int64)
    sizes = np.frombuffer(sets["high"], np.uint32).astype(np.int64)
    parts = [r for r in rows if r["kind"] == _REPEATED]
    values = [_unpack(r["low"], r["high"]) | np.uint64(r["bucket"]) << np.uint64(40) for r in parts]
    values = np.concatenate(values) if parts else np.zeros(0, np.uint64)
    refs = np.concatenate([np.frombuffer(r["row"], np.uint16) for r in parts]) if parts else np.zeros(0, np.uint16)
    counts = np.bincount(refs, minlength=len(sizes))
    linked = (counts >= _needed(sizes)) & (counts > 0)
    values, refs = values[linked[refs]], refs[linked[refs]]
    values = values[np.argsort(refs, kind="stable")].view(np.int64)
    limits = np.concatenate(([0], np.cumsum(counts[linked]))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(limits), pa.array(values))
    return pa.table([pa.array(signatures[linked]), pa.array(sizes[linked]), lists], names=["node", "size", "shared"])


def candidate_sets(docs: DataFrame, text_col: str) -> DataFrame:
    """Distinct sets that may link, with their repeated shingles: node, size, shared."""
    bits = max(4, min(20, (2 * task_count(docs) - 1).bit_length()))
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    sent = texts.mapInArrow(_scatter(bits), _PACKED)
    repeated = sent.groupBy("bucket").applyInArrow(_keep_repeated, _PACKED)
    sets = repeated.groupBy("flush").applyInArrow(_gather, "node long, size long, shared array<long>")
    return sets.dropDuplicates(["node"])


def _ranked(sets: DataFrame) -> DataFrame:
    """Shingles that several nodes hold, as (holders, shingle), rarest first."""
    held = sets.select("node", "size", F.explode("shared").alias("shingle"))
    holders = held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    return (
        held.join(holders, "shingle")
        .groupBy("node")
        .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked"))
        .filter(F.size("ranked") * 100 >= F.col("size") * MIN_PERCENT)
    )


def _postings(nodes: DataFrame) -> DataFrame:
    """Each node's prefix, one row a shingle, with its rank and the matches that it asks for.

    ``smallest`` is the least size that a partner can have.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, size, smallest, ranked = batch.columns
            limits = ranked.offsets.to_numpy()
            flat = ranked.values
            holders, keys = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            out = []
            for i, (n, s) in enumerate(zip(size.to_numpy(), smallest.to_numpy())):
                h = holders[limits[i] : limits[i + 1]]
                overlap = max(_needed(n), -(-MIN_PERCENT * (n + s) // (100 + MIN_PERCENT)))
                if len(h) < overlap:
                    out.append((0, 0))
                    continue
                total = np.cumsum(h)
                matches = [m for m in _MATCH_CHOICES if m <= overlap]
                lengths = [len(h) - overlap + m for m in matches]
                costs = [total[k - 1] * (1 + _VERIFY_COST / m) for k, m in zip(lengths, matches)]
                best = int(np.argmin(costs))
                out.append((lengths[best], matches[best]))
            length, matches = np.array(out, np.int64).reshape(-1, 2).T
            rows = np.repeat(np.arange(len(length)), length)
            at = np.arange(len(rows)) - np.repeat(np.cumsum(length) - length, length) + limits[:-1][rows]
            shared = np.diff(limits)
            yield pa.record_batch(
                [pa.array(x) for x in (keys[at], at - limits[:-1][rows], node.to_numpy()[rows], size.to_numpy()[rows], shared[rows].astype(np.int64), matches[rows])],
                names=["shingle", "rank", "node", "size", "shared", "matches"],
            )

    return nodes.select("node", "size", "smallest", "ranked").mapInArrow(
        choose, "shingle long, rank long, node long, size long, shared long, matches long"
    )


def _linked(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those whose sets reach the required similarity."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("ranked.shingle").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.col("size_a") + F.col("size_b") - both
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(both * 100 >= union * MIN_PERCENT).select("a", "b")


def links_between_sets(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join exactly the nodes which are connected by similar sets."""
    ranked = stored(_ranked(sets), "ranked-sets")
    wide = _postings(ranked.withColumn("smallest", _needed_column("size")))
    least = wide.groupBy("shingle").agg(F.min("size").alias("least"))
    least = wide.select("shingle", "node").join(least, "shingle").groupBy("node").agg(F.min("least").alias("smallest"))
    nodes = ranked.join(least, "node")
    postings = stored(_postings(nodes), "prefixes")

    # one comparison a node: with the most central node of the bucket that it shares most with
    central = postings.groupBy("shingle").agg(F.max(F.struct(F.col("shared") / F.col("size"), "node")).alias("top"))
    central = central.select("shingle", F.col("top.node").alias("b"))
    tries = postings.select("shingle", F.col("node").alias("a")).join(central, "shingle").filter("a != b")
    tries = tries.groupBy("a", "b").agg(F.count("*").alias("n")).groupBy("a").agg(F.max(F.struct("n", "b")).alias("top"))
    first = stored(_linked(tries.select("a", F.col("top.b").alias("b")), ranked), "central-links")

    # then only what these links leave apart
    groups = connected_components(first)
    labels = lambda x, key: x.join(groups.select(F.col("node").alias(key), F.col("component").alias(f"{key}_group")), key, "left").withColumn(
        f"{key}_group", F.coalesce(f"{key}_group", key)
    )
    main = labels(central, "b").select("shingle", F.col("b_group").alias("main"))
    members = stored(labels(postings, "node").join(main, "shingle"), "prefix-groups")
    side = lambda x: members.select("shingle", "main", *(F.col(c).alias(f"{c}_{x}") for c in ("rank", "size", "shared", "matches", "node_group")), F.col("node").alias(x))
    # both sizes are known now, so both prefixes end where this pair's would, and the
    # shingles before and after a common one bound what the pair can share in all
    overlap = f"ceil({MIN_PERCENT} * (size_a + size_b) / {100 + MIN_PERCENT})"
    apart = F.expr(
        "node_group_a != node_group_b and (node_group_b = main or a < b)"
        f" and rank_a < shared_a - {overlap} + least(matches_a, matches_b)"
        f" and rank_b < shared_b - {overlap} + least(matches_a, matches_b)"
        f" and least(rank_a, rank_b) + least(shared_a - rank_a, shared_b - rank_b) >= {overlap}"
    )
    pairs = (
        side("a").filter("node_group_a != main").join(side("b").drop("main"), "shingle").filter(apart)
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("n"), F.min(F.least("matches_a", "matches_b")).alias("needed"))
        .filter("n >= needed")
    )
    return first.unionByName(_linked(pairs.select("a", "b"), ranked))


def _needed_column(size: str):
    return F.ceil(F.col(size) * MIN_PERCENT / 100).cast("long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, the smallest linked doc_id.

    Null, empty and blank texts have no shingles and link with nothing.  Rows that repeat
    an id each count; null ids take part and form components with the non-null ones.
    """
    signed = stored(shingle_signatures(docs, id_col, text_col), "shingle-signatures")
    links = stored(links_between_sets(stored(candidate_sets(docs, text_col), "candidate-sets")), "links")
    smallest = signed.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("own_id"))
    groups = connected_components(links)
    named = groups.join(smallest, "node")
    leaders = named.groupBy("component").agg(F.min("own_id").alias("component_id"))
    grouped = named.join(leaders, "component").select("node", "component_id")
    by_node = smallest.join(grouped, "node", "left").select("node", F.coalesce("component_id", "own_id").alias("component_id"))
    return (
        signed.join(by_node, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
