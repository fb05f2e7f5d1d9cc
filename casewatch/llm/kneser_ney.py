"""An interpolated, modified Kneser-Ney language model of word sequences.

A model of order n predicts each word from the n - 1 words before it.

Counting.  Words are numbered first, frequent ones low, so that sequences of them compress well.
Tasks count the n-word sequences of their texts and send the sums, packed as byte arrays, to
buckets.  The words between a sequence's first and last choose its bucket, so
that most of what differs in only one of the two meets there; sequences around frequent
words are spread over a grid by their first and last word as well.  Each bucket adds up its
sequences, stores them as a sorted hash array, and reports how many kinds of words stand
before and after each shorter sequence, which is all that the next lower order needs.

Scoring.  Workers memory-map the sorted arrays and look up whole blocks of text at a time.
The model keeps every sequence, so it grows with the corpus; no part of it is collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.arrays import locate, map_array, write_array
from casewatch.llm.storage import stored, task_count
from casewatch.llm.text_bytes import mix, split_words, text_chunks
from casewatch.workspace import run_dir

_FLUSH_TOKENS = 2_000_000
_SCORE_TOKENS = 500_000
_FREQUENT_SHARE = 1000  # a word is frequent from this fraction of all tokens on, so few are
_ID_BITS = 48
_END, _START = np.uint64(1), np.uint64(2)  # ids, and numbers, that stand for the limits of a text
_PACKED = "bucket int, keys binary, others binary, counts binary"
# per sequence: its count (for a shorter one, the kinds of words before it), then over what
# follows it: the sum of counts, and the kinds of words seen once, twice, more
_COLUMNS = 5
_WORD_COLUMNS = 1 + _COLUMNS  # a word has its number of occurrences before these
_ZSTD = pa.Codec("zstd", compression_level=1)


def _tokens(texts: pa.Array, size: int, starts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word ids of whole texts, each between its starts and an end, and each text's token range."""
    parts, counts = [], []
    for chunk in text_chunks(texts):
        words = split_words(chunk)
        ids = words.hashes >> np.uint64(64 - _ID_BITS)
        n = np.diff(words.limits) + starts + 1
        ends = np.cumsum(n) - 1
        out = np.full(int(n.sum()), _END)
        inner = np.ones(len(out), bool)
        inner[ends] = False
        for k in range(starts):
            at = ends - n + 1 + k
            out[at], inner[at] = _START, False
        out[inner] = ids
        parts.append(out)
        counts.append(n)
        if sum(map(len, parts)) >= size:
            yield np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(counts))))
            parts, counts = [], []
    if parts:
        yield np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def _predicted(limits: np.ndarray, starts: int) -> np.ndarray:
    """Where tokens other than starts stand."""
    predicted = np.ones(limits[-1], bool)
    for k in range(starts):
        predicted[limits[:-1] + k] = False
    return np.flatnonzero(predicted)


def _gram_keys(grams: list[np.ndarray]) -> np.ndarray:
    """One number for each sequence, given its first words, its second words and so on."""
    keys = grams[0]
    for words in grams[1:]:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + words)
    return keys


def _gram_buckets(grams: list[np.ndarray], frequent: np.ndarray, bits: int) -> np.ndarray:
    if len(grams) == 1:
        return np.where(grams[0] > _START, grams[0] & np.uint64((1 << bits) - 1), np.uint64(0)).astype(np.int32)
    top = lambda words, n: mix(words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - n)
    low = bits - bits // 2
    buckets = top(grams[0], bits // 2) << np.uint64(low) | top(grams[-1], low)
    if len(grams) > 2:
        between = top(_gram_keys(grams[1:-1]), bits)
        spread = np.all([locate(words, frequent)[1] for words in grams[1:-1]], axis=0)
        buckets = np.where(spread, buckets ^ between, between)
    return buckets.astype(np.int32)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 4
    types = [pa.int32()] + [pa.binary()] * 3
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)], names=["bucket", "keys", "others", "counts"])


def _by_bucket(buckets: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    limits = np.searchsorted(buckets, np.arange((1 << bits) + 1))
    for b in np.flatnonzero(np.diff(limits)):
        yield int(b), slice(limits[b], limits[b + 1])


def _smallest(counts: np.ndarray) -> np.dtype:
    """The smallest type that holds all the counts."""
    return np.min_scalar_type(int(counts.max(initial=0)))


def _distinct(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, which are few as most counts are small, and each row's place among them."""
    _, at, place = np.unique(_gram_keys(list(columns.T.astype(np.uint64))), return_index=True, return_inverse=True)
    return columns[at], place.astype(np.min_scalar_type(len(at)))


def _pressed(data: bytes) -> bytes:
    return np.uint64(len(data)).tobytes() + _ZSTD.compress(data, asbytes=True)


def _unpressed(data: pa.Buffer) -> memoryview:
    return memoryview(_ZSTD.decompress(data.slice(8), int.from_bytes(data.slice(0, 8), "little")))


def _narrow(columns: np.ndarray) -> bytes:
    """Sums as bytes: the number of columns, their item sizes, the distinct rows, and the places."""
    rows, place = _distinct(columns)
    parts = [column.astype(_smallest(column)) for column in rows.T]
    head = bytes([len(parts), *(x.itemsize for x in parts)]) + np.uint32(len(rows)).tobytes()
    return _pressed(head + b"".join(x.tobytes() for x in (*parts, place)))


def _widened(counts: pa.BinaryScalar) -> np.ndarray:
    """The sums that :func:`_narrow` packed."""
    data = _unpressed(counts.as_buffer())
    at = 1 + data[0]
    sizes = list(data[1:at])
    rows = np.empty((int.from_bytes(data[at : at + 4], "little"), len(sizes)), np.int64)
    at += 4
    for k, size in enumerate(sizes):
        rows[:, k] = np.frombuffer(data, f"u{size}", len(rows), at)
        at += size * len(rows)
    return rows[np.frombuffer(data[at:], np.min_scalar_type(len(rows)))]


def _packed_ids(grams: list[np.ndarray]) -> bytes:
    """The words of each place, lowest bytes first; high bytes differ little and compress well."""
    words = np.stack(grams)
    width = max(1, (int(words.max(initial=0)).bit_length() + 7) // 8)
    planes = words.view(np.uint8).reshape(len(grams), -1, 8)[:, :, :width].transpose(0, 2, 1)
    return _pressed(bytes([width]) + planes.tobytes())


def _unpacked_ids(keys: pa.BinaryScalar, size: int) -> list[np.ndarray]:
    data = keys.as_buffer()
    if not data.size:
        return [np.zeros(0, np.uint64)] * size
    data = _unpressed(data)
    width = data[0]
    planes = np.frombuffer(data[1:], np.uint8)
    words = np.zeros((size, len(planes) // (size * width), 8), np.uint8)
    words[:, :, :width] = planes.reshape(size, width, -1).transpose(0, 2, 1)
    return list(words.view(np.uint64)[:, :, 0])


def _rows(grams: list[np.ndarray], columns: np.ndarray, frequent: np.ndarray, bits: int) -> list[tuple]:
    """Packed rows of sums, one for each bucket."""
    buckets = _gram_buckets(grams, frequent, bits)
    order = np.lexsort((grams[-1], *grams[:-1], buckets))  # equal words side by side compress well
    grams, columns = [words[order] for words in grams], columns[order]
    return [(b, _packed_ids([words[at] for words in grams]), b"", _narrow(columns[at])) for b, at in _by_bucket(buckets[order], bits)]


def _add_up(grams: list[np.ndarray], columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The distinct sequences by ascending key: keys, words, and summed columns."""
    keys = _gram_keys(grams)
    order = np.argsort(keys, kind="stable")
    keys, starts = np.unique(keys[order], return_index=True)
    return keys, [words[order[starts]] for words in grams], np.add.reduceat(columns[order], starts, axis=0)


def _sum_grams(table: pa.Table, size: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    grams = zip(*(_unpacked_ids(x, size) for x in table.column("keys")))
    return _add_up([np.concatenate(words) for words in grams], np.concatenate([_widened(x) for x in table.column("counts")]))


def _sum_words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, _, columns = _sum_grams(table, 1)
    return words, columns


def _sum_seen(table: pa.Table, order: int) -> np.ndarray:
    """For each length from two words on, how many sequences were seen one to four times."""
    return sum((np.frombuffer(x.as_buffer(), np.int64) for x in table.column("others") if len(x.as_buffer())), np.zeros(4 * (order - 1), np.int64))


def _count_words(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in _tokens(batch.column(0), _FLUSH_TOKENS):
                words, counts = np.unique(tokens, return_counts=True)
                columns = np.zeros((len(words), _WORD_COLUMNS), np.int64)
                columns[:, 0] = counts
                rows = _by_bucket(_id_buckets(words, bits), bits)
                yield _batch([(b, _packed_ids([words[at]]), b"", _narrow(columns[at])) for b, at in rows])

    return count


def _id_buckets(ids: np.ndarray, bits: int) -> np.ndarray:
    """The part of the vocabulary that holds each word id; ascending if the ids are."""
    return (ids >> np.uint64(_ID_BITS - bits)).astype(np.int32)


def _numbers(tokens: np.ndarray, bits: int, folder: str) -> np.ndarray:
    """Each token's number in the vocabulary, 0 for an unknown word."""
    ids, back = np.unique(tokens, return_inverse=True)
    numbers = np.zeros(len(ids), np.uint64)
    for b, part in _by_bucket(_id_buckets(ids, bits), bits):
        known = _mapped(folder, f"ids-{b}")
        if known is not None:
            place, there = locate(ids[part], known)
            numbers[part][there] = _mapped(folder, f"numbers-{b}")[place[there]]
    return numbers[back]


def _count_grams(order: int, bits: int, frequent: np.ndarray, folder: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, limits in _tokens(batch.column(0), _FLUSH_TOKENS, order - 1):
                last = _predicted(limits, order - 1)
                tokens = _numbers(tokens, bits, folder)
                grams = [tokens[last - k] for k in reversed(range(order))]
                _, at, counts = np.unique(_gram_keys(grams), return_index=True, return_counts=True)
                yield _batch(_rows([words[at] for words in grams], counts[:, None], frequent, bits))

    return count


def _merge_words(bits: int, folder: str):
    """Add up one bucket's words, and number them from the most frequent on."""

    def merge(table: pa.Table) -> pa.Table:
        ids, columns = _sum_words(table)
        bucket = table.column("bucket")[0].as_py()
        numbers = np.empty(len(ids), np.uint64)
        # the bucket fills the lowest bits, so numbers are unique without a count over all buckets
        numbers[np.argsort(-columns[:, 0], kind="stable")] = np.arange(1, len(ids) + 1, dtype=np.uint64) << np.uint64(bits) | np.uint64(bucket)
        numbers = np.where(ids > _START, numbers, ids)
        write_array(folder, f"ids-{bucket}", ids)
        write_array(folder, f"numbers-{bucket}", numbers.astype(_smallest(numbers)))
        return pa.Table.from_batches([_batch([(bucket, _packed_ids([numbers]), b"", _narrow(columns))])])

    return merge


def _write_sums(folder: str, name: str, keys: np.ndarray, columns: np.ndarray) -> None:
    """Store sorted keys, the distinct rows of their columns, and each key's place among these."""
    rows, place = _distinct(columns)
    write_array(folder, f"keys-{name}", keys)
    write_array(folder, f"places-{name}", place)
    write_array(folder, f"rows-{name}", rows.astype(_smallest(rows)))


def _merge_grams(size: int, order: int, bits: int, frequent: np.ndarray, folder: str):
    """Store one bucket's sequences of ``size`` words, and report what stands before and after
    each shorter one."""

    def merge(table: pa.Table) -> pa.Table:
        keys, grams, columns = _sum_grams(table, size)
        bucket = table.column("bucket")[0].as_py()
        counts = columns[:, 0]
        # after more than one start, a sequence is really a shorter one at the start of a text;
        # nothing can stand before that, so it counts as often as it occurs
        whole = grams[1] != _START
        _write_sums(folder, f"{size}-{bucket}", keys[whole], columns[whole])
        seen = _sum_seen(table, order)
        seen[4 * (size - 2) : 4 * (size - 1)] += np.bincount(np.minimum(counts[whole], 5), minlength=6)[1:5]

        n = len(counts)
        shorter = [np.concatenate([words, before[whole]]) for words, before in zip(grams[1:], grams[:-1])]
        sums = np.zeros((len(shorter[0]), _COLUMNS), np.int64)
        sums[:n, 0] = np.where(whole, 1, counts)
        sums[n:, 1] = counts[whole]
        sums[np.arange(n, len(sums)), 1 + np.minimum(counts[whole], 3)] += 1
        if size == 2:
            sums = np.pad(sums, ((0, 0), (1, 0)))
        _, shorter, sums = _add_up(shorter, sums)
        return pa.Table.from_batches([_batch([*_rows(shorter, sums, frequent, bits), (bucket, b"", seen.tobytes(), _narrow(sums[:0]))])])

    return merge


def _store_words(folder: str, order: int):
    """Store one bucket's words; return its sums for the whole model."""

    def store(table: pa.Table) -> pa.Table:
        words, columns = _sum_words(table)
        _write_sums(folder, f"1-{table.column('bucket')[0].as_py()}", words, columns)
        own = words != _START
        kinds = np.bincount(np.minimum(columns[own, 1], 5), minlength=6)[1:6]
        sums = [int(columns[own, 0].sum()), int((columns[own, 0] > 0).sum()), int(columns[own, 1].sum()), *map(int, kinds), *map(int, _sum_seen(table, order))]
        return pa.table({"sums": pa.array([sums], pa.list_(pa.int64()))})

    return store


def _discounts(seen: np.ndarray) -> np.ndarray:
    """The discounts of things seen once, twice, and more often; index 0 is unused."""
    n = np.maximum(np.asarray(seen, float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)])


@dataclass(frozen=True)
class SequenceModel:
    """Where the arrays lie, and the sums over the whole model."""

    folder: str
    order: int
    bits: int
    frequent: tuple[int, ...]
    tokens: int
    vocabulary: int
    kinds: int  # distinct pairs
    freed: float  # what the discounts of single words leave over
    discounts: tuple[tuple[float, ...], ...]  # by length, from single words on


def fit_sequence_model(texts: DataFrame, order: int = 3, text_col: str = "text") -> SequenceModel:
    """Count whole texts and store the model, which predicts a word from ``order`` - 1 before it.

    Null is an empty text, which has only an end.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    bits = max(4, min(14, (task_count(texts) - 1).bit_length()))
    folder = run_dir(texts.sparkSession, "sequence-model")
    texts = texts.select(F.col(text_col).cast("string").alias("text"))
    words = texts.mapInArrow(_count_words(bits), _PACKED).groupBy("bucket").applyInArrow(_merge_words(bits, folder), _PACKED)
    words = stored(words, "word-counts")

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, columns in zip(batch.column(0), batch.column(1)):
                counts = _widened(columns)[:, 0]
                often = np.zeros(len(counts), bool) if total is None else counts * _FREQUENT_SHARE >= total
                ids = _unpacked_ids(keys, 1)[0][often]
                yield pa.record_batch([pa.array([int(counts.sum())]), pa.array([ids.tolist()], pa.list_(pa.int64()))], names=["total", "ids"])

    total = None
    total = words.select("keys", "counts").mapInArrow(top, "total long, ids array<long>").agg(F.sum("total")).first()[0] or 0
    often = words.select("keys", "counts").mapInArrow(top, "total long, ids array<long>").select(F.explode("ids")).collect()
    frequent = np.array(sorted(row[0] for row in often), np.uint64)  # at most _FREQUENT_SHARE words

    grams = texts.mapInArrow(_count_grams(order, bits, frequent, folder), _PACKED)
    for size in range(order, 1, -1):
        grams = grams.groupBy("bucket").applyInArrow(_merge_grams(size, order, bits, frequent, folder), _PACKED)
    sums = words.union(grams).groupBy("bucket").applyInArrow(_store_words(folder, order), "sums array<long>")
    sums = sums.select(*(F.col("sums")[i].alias(f"s{i}") for i in range(8 + 4 * (order - 1))))
    sums = [x or 0 for x in sums.agg(*(F.sum(c) for c in sums.columns)).first()]
    discounts = [_discounts(sums[3:7]), *(_discounts(sums[i : i + 4]) for i in range(8, len(sums), 4))]
    one = discounts[0]
    freed = sums[3] * one[1] + sums[4] * one[2] + sum(sums[5:8]) * one[3]
    return SequenceModel(folder, order, bits, tuple(map(int, frequent)), sums[0], sums[1], sums[2], float(freed), tuple(tuple(map(float, x)) for x in discounts))


def fit_pair_model(texts: DataFrame, text_col: str = "text") -> SequenceModel:
    """The model of order 2, which is the smallest."""
    return fit_sequence_model(texts, 2, text_col)


@lru_cache(maxsize=16384)
def _mapped(folder: str, name: str) -> np.ndarray | None:
    return map_array(folder, name)


def _look_up(model: SequenceModel, grams: list[np.ndarray]) -> np.ndarray:
    """The stored columns of each sequence, 0 where it is missing."""
    keys, at, back = np.unique(_gram_keys(grams), return_index=True, return_inverse=True)
    buckets = _gram_buckets([words[at] for words in grams], np.array(model.frequent, np.uint64), model.bits)
    order = np.argsort(buckets, kind="stable")
    keys = keys[order]
    out = np.zeros((len(keys), _WORD_COLUMNS if len(grams) == 1 else _COLUMNS), np.int64)
    for b, part in _by_bucket(buckets[order], model.bits):
        stored_keys, places, rows = (_mapped(model.folder, f"{kind}-{len(grams)}-{b}") for kind in ("keys", "places", "rows"))
        if stored_keys is not None:
            place, there = locate(keys[part], stored_keys)
            found = rows[places[place[there]]]
            out[part, : found.shape[1]][there] = found
    where = np.empty(len(order), np.int64)
    where[order] = np.arange(len(order))
    return out[where[back]]


def _score(model: SequenceModel, texts: pa.Array) -> list[np.ndarray]:
    """Per text: tokens, known tokens, unigram log10 sum, and the model's log10 sum."""
    one = np.array(model.discounts[0])
    results = [[np.zeros(0)] for _ in range(4)]
    for tokens, limits in _tokens(texts, _SCORE_TOKENS, model.order - 1):
        last = _predicted(limits, model.order - 1)  # starts are given, not predicted
        tokens = _numbers(tokens, model.bits, model.folder)
        columns = _look_up(model, [tokens])
        count, before = columns[last, 0], columns[last, 1]
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
        # the lower orders count in how many kinds of places a word stands; what the discounts
        # free is shared by all words, and one more that stands for every unknown word
        kept = (before > 0) * (before - one[np.minimum(before, 3)])
        chance = (kept + (model.freed if model.kinds else 1.0) / (model.vocabulary + 1)) / max(1, model.kinds)
        context = columns[:, 1:]  # of the sequence that ends at each token
        for size in range(2, model.order + 1):
            discounts = np.array(model.discounts[size - 1])
            follows = context[last - 1]
            total = np.maximum(follows[:, 1], 1)
            rest = np.where(follows[:, 1] > 0, follows[:, 2:] @ discounts[1:] / total, 1.0)  # what discounts free
            context = np.zeros((len(tokens), _COLUMNS), np.int64)
            context[last] = _look_up(model, [tokens[last - k] for k in reversed(range(size))])
            seen = context[last, 0]
            chance = (seen > 0) * (seen - discounts[np.minimum(seen, 3)]) / total + rest * chance
        first = limits[:-1] - (model.order - 1) * np.arange(len(limits) - 1)
        for k, values in enumerate((np.ones(len(last)), count > 0, base, np.log10(chance))):
            results[k].append(np.add.reduceat(values.astype(float), first))
    return [np.concatenate(r) for r in results]


def text_scores(text: Column, model: SequenceModel) -> Column:
    """A struct for a text column: n_tokens, n_known, base_score and score (log10).

    ``n_tokens`` counts the end of the text; ``base_score`` is the smoothed unigram model.
    Perplexity is ``10 ** (-score / n_tokens)``.
    """

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(texts: pa.Array) -> pa.Array:
        tokens, known, base, full = _score(model, texts)
        arrays = [pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(full)]
        return pa.StructArray.from_arrays(arrays, names=["n_tokens", "n_known", "base_score", "score"])

    return score(text.cast("string"))
