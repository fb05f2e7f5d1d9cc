"""SentencePiece encoding and decoding of whole corpora.

Text is cut wherever no piece of the vocabulary could span the cut, which leaves short
units that repeat all over the corpus.  Each distinct unit is encoded once:

1. Its substrings up to the longest piece are exploded and joined to the piece table,
   which gives the edges of a lattice.
2. The edges are grouped by unit.
3. A fold with Spark's ``aggregate`` finds the path.  The vocabulary is of the byte-pair
   kind, whose result is not the path with the best total score, so the fold does not add
   up scores: it starts from single characters and joins, step by step, the neighbours
   whose union is the best-ranked edge, the leftmost first.

The results are stored as sorted hash arrays, which the workers that encode the texts map
into memory.  Characters outside the vocabulary become their bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.arrays import locate, map_array, write_array
from casewatch.llm.storage import stored, task_count
from casewatch.llm.text_bytes import Chunk, hash_spans, text_chunks
from casewatch.workspace import run_dir

_SPACE = "▁"  # stands for a space in the vocabulary
_CHUNK_BYTES = 1 << 20
_UNITS_PER_TASK = 50_000  # distinct units whose lattices one task builds
_FOLD_LENGTH = 48  # longer units would make the fold's repeated scans costly


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a space for the space mark, ranked by when they join; and byte ids."""

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]  # what each id stands for
    longest: int
    neighbours: np.ndarray = field(repr=False)  # which bytes stand side by side in a piece


def read_vocabulary(model_path: str) -> Vocabulary:
    """Read a byte-pair ``.model`` file that falls back to bytes and keeps text as it is."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(model_path, "rb") as file:
        model.ParseFromString(file.read())
    normal, byte = 1, 6
    pieces = [(i, p.piece.replace(_SPACE, " "), p.score) for i, p in enumerate(model.pieces) if p.type == normal]
    order = {score: rank for rank, score in enumerate(sorted({score for _, _, score in pieces}, reverse=True))}
    texts = [b""] * len(model.pieces)
    neighbours = np.zeros((256, 256), bool)
    for i, text, _ in pieces:
        texts[i] = text.encode()
        codes = np.frombuffer(texts[i], np.uint8)
        neighbours[codes[:-1], codes[1:]] = True
    byte_ids = [i for i, p in enumerate(model.pieces) if p.type == byte]
    for code, i in enumerate(byte_ids):
        texts[i] = bytes([code])
    return Vocabulary(
        {text: i for i, text, _ in pieces}, {text: order[score] for _, text, score in pieces},
        tuple(byte_ids), tuple(texts), max(len(text) for _, text, _ in pieces), neighbours,
    )


def _units(chunk: Chunk, neighbours: np.ndarray) -> tuple[Chunk, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk with a space before each text, and its units: starts, ends, row ranges."""
    full = chunk.lengths() > 0
    data = np.insert(chunk.data, chunk.limits[:-1][full], np.uint8(32))
    limits = chunk.limits + np.concatenate(([0], np.cumsum(full)))
    begins = np.ones(len(data), bool)
    begins[1:] = ~neighbours[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
    begins[limits[:-1][full]] = True
    starts = np.flatnonzero(begins)
    return Chunk(chunk.first, chunk.last, data, limits), starts, np.append(starts[1:], len(data)), np.searchsorted(starts, limits)


def distinct_units(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The distinct units of a text column named ``text``, as the column ``unit``."""
    neighbours = vocabulary.neighbours

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(0), _CHUNK_BYTES):
                spaced, starts, ends, _ = _units(chunk, neighbours)
                _, firsts = np.unique(hash_spans(spaced.data, starts, ends, fold=False), return_index=True)
                # the units cover the bytes without gaps, so their starts are the offsets of an array
                offsets = np.append(starts, len(spaced.data)).astype(np.int64)
                every = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(spaced.data)])
                yield pa.record_batch([every.take(pa.array(firsts)).cast(pa.string())], names=["unit"])

    return texts.select("text").mapInArrow(find, "unit string").distinct()


def merge_pieces(unit: str, ranks: dict[str, int]) -> list[str]:
    """Join neighbours by rank, leftmost first, until no union is a piece."""
    n = len(unit)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    alive = [True] * n
    queue = [(ranks[unit[i : i + 2]], i, i + 1, i + 2) for i in range(n - 1) if unit[i : i + 2] in ranks]
    heapq.heapify(queue)
    while queue:
        _, i, middle, end = heapq.heappop(queue)
        if not (alive[i] and after[i] == middle and middle < n and alive[middle] and after[middle] == end):
            continue
        alive[middle], after[i] = False, end
        if end < n:
            before[end] = i
        for a, m, e in ((before[i], i, end), (i, end, after[end] if end < n else n + 1)):
            if a >= 0 and e <= n and unit[a:e] in ranks:
                heapq.heappush(queue, (ranks[unit[a:e]], a, m, e))
    return [unit[i : after[i]] for i in range(n) if alive[i]]


def encode_units(units: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each unit with ``parts``, the substrings that it is encoded as.

    ``units`` holds distinct strings in the column ``unit``.
    """
    spark = units.sparkSession
    # as many rows as the vocabulary has pieces, whatever the corpus
    table = F.broadcast(spark.createDataFrame(list(vocabulary.ranks.items()), "piece string, rank int"))
    short = units.filter(F.length("unit") <= _FOLD_LENGTH).withColumn("n", F.length("unit"))
    starts = short.filter("n > 1").select("unit", "n", F.explode(F.sequence(F.lit(1), F.col("n") - 1)).alias("start"))
    ends = F.sequence(F.col("start") + 2, F.least(F.col("start") + vocabulary.longest, F.col("n") + 1))
    edges = starts.select("unit", "start", F.explode(ends).alias("end"))
    edges = edges.withColumn("piece", F.expr("substring(unit, start, end - start)")).join(table, "piece")
    lattice = edges.groupBy("unit").agg(F.map_from_entries(F.collect_list(F.struct(F.expr("start * 64 + end"), "rank"))).alias("ranks"))

    none = F.lit(1 << 40)

    def once(value: Column, use) -> Column:
        """``use(value)`` with the value bound to a variable, so that Spark computes it once."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def joined_cuts(ranks: Column) -> Column:
        def join_best(cuts: Column, _: Column) -> Column:
            """Remove the cut between the two neighbours whose union has the best rank."""
            inner = F.sequence(F.lit(2), F.greatest(F.size(cuts) - 1, F.lit(2)))
            union = lambda i: F.get(cuts, i - 2) * 64 + F.get(cuts, i)
            unions = F.transform(inner, lambda i: F.coalesce(F.element_at(ranks, union(i)).cast("long") * 64, none) + i)
            return once(F.array_min(unions), lambda best: F.when(best < none, F.array_remove(cuts, F.get(cuts, best % 64 - 1))).otherwise(cuts))

        return F.aggregate(F.sequence(F.lit(1), F.length("unit") - 1), F.sequence(F.lit(1), F.length("unit") + 1), join_best)

    parts = F.transform(
        F.sequence(F.lit(1), F.size("cuts") - 1),
        lambda i: F.substring(F.col("unit"), F.get("cuts", i - 1), F.get("cuts", i) - F.get("cuts", i - 1)),
    )
    joined = lattice.select("unit", once(F.col("ranks"), joined_cuts).alias("cuts")).select("unit", parts.alias("parts"))
    ranks = vocabulary.ranks

    def merge(column: pa.Array) -> pa.Array:
        return pa.array([merge_pieces(unit, ranks) for unit in column.to_pylist()], pa.list_(pa.string()))

    long = units.filter(F.length("unit") > _FOLD_LENGTH).select("unit", F.arrow_udf(merge, "array<string>")("unit").alias("parts"))
    return joined.unionByName(long)


@dataclass(frozen=True)
class PieceEncoder:
    """Where the encoded units lie, and what is needed to find and complete them."""

    folder: str
    bits: int
    neighbours: np.ndarray = field(repr=False)


def fit_encoder(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> PieceEncoder:
    """Encode every distinct unit of the texts and store the results."""
    bits = max(4, min(14, (task_count(docs) - 1).bit_length()))
    folder = run_dir(docs.sparkSession, "encoded-units")
    units = stored(distinct_units(docs.select(_plain(F.col(text_col)).alias("text")), vocabulary), "distinct-units")
    # dealt by unit once, for the lattices as well as for the join of their results
    units = units.repartition(max(task_count(docs), -(-units.count() // _UNITS_PER_TASK)), "unit")
    encoded = units.join(encode_units(units, vocabulary), "unit", "left")
    ids, byte_ids = vocabulary.ids, vocabulary.byte_ids

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.zeros(0, np.uint64)]
            for chunk in text_chunks(batch.column(0)):
                hashes.append(hash_spans(chunk.data, chunk.limits[:-1], chunk.limits[1:], fold=False))
            hashes = np.concatenate(hashes)
            numbers = []
            for unit, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                row = []
                for part in parts or unit:  # without edges, each character stands alone
                    known = ids.get(part)
                    row += [known] if known is not None else [byte_ids[b] for b in part.encode()]
                numbers.append(row)
            buckets = (hashes >> np.uint64(64 - bits)).astype(np.int32)
            yield pa.record_batch([pa.array(buckets), pa.array(hashes.view(np.int64)), pa.array(numbers, pa.list_(pa.int32()))], names=["bucket", "hash", "ids"])

    def store(table: pa.Table) -> pa.Table:
        hashes = table.column("hash").to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        rows = table.column("ids").combine_chunks().take(pa.array(order))
        rows = rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
        bucket = table.column("bucket")[0].as_py()
        write_array(folder, f"units-{bucket}", hashes[order])
        write_array(folder, f"limits-{bucket}", rows.offsets.to_numpy())
        write_array(folder, f"ids-{bucket}", rows.values.to_numpy())
        return pa.table({"n": pa.array([len(hashes)])})

    numbered = encoded.select("unit", "parts").mapInArrow(number, "bucket int, hash long, ids array<int>")
    numbered.groupBy("bucket").applyInArrow(store, "n long").agg(F.sum("n")).collect()
    return PieceEncoder(folder, bits, vocabulary.neighbours)


def _plain(text: Column) -> Column:
    """The text with its space marks as spaces, which encode alike; null is empty."""
    return F.coalesce(F.replace(text.cast("string"), F.lit(_SPACE), F.lit(" ")), F.lit(""))


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> np.ndarray | None:
    return map_array(folder, name)


def _encode(encoder: PieceEncoder, texts: pa.Array) -> pa.Array:
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for chunk in text_chunks(texts):
        spaced, starts, ends, limits = _units(chunk, encoder.neighbours)
        hashes, place = np.unique(hash_spans(spaced.data, starts, ends, fold=False), return_inverse=True)
        buckets = (hashes >> np.uint64(64 - encoder.bits)).astype(np.int64)
        found, counts = [], np.zeros(len(hashes), np.int64)
        ranges = np.searchsorted(buckets, np.arange((1 << encoder.bits) + 1))
        for b in np.flatnonzero(np.diff(ranges)):
            own = slice(ranges[b], ranges[b + 1])
            keys, offsets, values = (_mapped(encoder.folder, f"{name}-{b}") for name in ("units", "limits", "ids"))
            at, there = locate(hashes[own], keys if keys is not None else np.zeros(0, np.uint64))
            if not there.all():
                raise ValueError("the encoder was fitted on other texts")
            first, n = offsets[at].astype(np.int64), (offsets[at + 1] - offsets[at]).astype(np.int64)
            counts[own] = n
            found.append(values[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())])
        table = np.concatenate(found) if found else np.zeros(0, np.int32)
        first = np.cumsum(counts) - counts
        n = counts[place]
        ids.append(table[np.repeat(first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())])
        sums = np.concatenate(([0], np.cumsum(n)))
        sizes.append(sums[limits[1:]] - sums[limits[:-1]])
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


def piece_ids(text: Column, encoder: PieceEncoder) -> Column:
    """The piece ids of a text column that the encoder was fitted on; null and empty: none."""
    return F.arrow_udf(lambda texts: _encode(encoder, texts), "array<int>")(_plain(text))


def decoded_text(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that an array of piece ids stands for."""
    # one string literal, which Spark splits once; hexadecimal, as a piece can be a part of a character
    pieces = F.split(F.lit(",".join(text.hex() for text in vocabulary.texts)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), "")), "UTF-8")
    return F.substr(text, F.lit(2))  # without the space that encoding puts first
