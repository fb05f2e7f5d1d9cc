"""Collocations: phrases whose parts occur together far more often than chance would have it.

Phrases are counted with weighted acyclic automata.  A phrase is a path of labels, its language
first and then its words, and carries its count as a weight.

1. *Build.*  Each task sorts the phrases of its texts and adds them one by one: a phrase adds
   only the labels after the prefix that it shares with the phrase before it.
2. *Union.*  The automata are dealt by ranges of the hashed prefix (language and first two
   words).  Those of one range are united, and the weights of equal paths added.
3. *Compose.*  The counts that a phrase's score needs are those of its parts, which lie in
   other ranges.  Each range asks for all parts of its frequent phrases at once, as an automaton
   without weights; composed with the counts of the range that owns them, it comes back with
   weights.

Automata travel as a few byte columns and are read and written with whole-array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch.llm.storage import stored
from casewatch.llm.text_bytes import fold_case, hash_spans, mix, text_chunks

CHUNK_BYTES = 2 << 20  # texts that one automaton is built from at a time
RANGE_BYTES = 8 << 20  # about so much text falls to each prefix range

_END = 0xFF  # follows each word in an automaton; no UTF-8 text has this byte
_PREFIX = 3  # labels that decide the range: the language and two words
_FIELDS = ("low_labels", "high_labels", "shapes", "weights", "large_weights", "words")
_AUTOMATON = ", ".join(f"{name} binary" for name in _FIELDS)
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[list(b".,;:!?\n\v\f\r")] = True


def _strings(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive byte strings of the given sizes."""
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def _content(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings in a row, and where each begins and ends."""
    strings = strings.cast(pa.large_binary())
    ends = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset : strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return (data[ends[0] : ends[-1]], ends - ends[0]) if len(ends) else (data[:0], np.zeros(1, np.int64))


def _alphabet(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct strings in byte order, and the number of each given string among them."""
    coded = strings.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]


def _keys(paths: np.ndarray, labels: int) -> np.ndarray:
    """One number for each path, in the order of the paths; equal only for equal paths."""
    keys, size = np.zeros(len(paths), np.int64), 1
    for column in paths.T:
        used = np.zeros(labels + 1, bool)
        used[column] = True  # the last place stands for no label, which comes first
        rank = np.append(np.cumsum(used[:-1]), 0)
        if size * (int(rank.max()) + 1) >= 1 << 62:
            distinct, keys = np.unique(keys, return_inverse=True)
            size = len(distinct)
        keys, size = keys * (rank.max() + 1) + rank[column], size * (int(rank.max()) + 1)
    return keys


def _union(paths: np.ndarray, weights: np.ndarray, labels: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct paths in order, with the sums of their weights."""
    keys = _keys(paths, labels)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(keys[order]) != 0))) if len(order) else order
    return paths[order[starts]], np.add.reduceat(weights[order], starts) if len(order) else weights


def _ranges(words: pa.Array, paths: np.ndarray, ranges: int) -> np.ndarray:
    """The prefix range that each path belongs to."""
    data, ends = _content(words)
    hashes = np.append(hash_spans(data, ends[:-1], ends[1:], fold=False), np.uint64(0))  # -1: no label
    found = np.zeros(len(paths), np.uint64)
    for column in paths.T[:_PREFIX]:
        found = mix(found + hashes[column])
    return ((found >> np.uint64(1)) % np.uint64(ranges)).astype(np.int64)


def _pack(words: pa.Array, paths: np.ndarray, weights: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """One automaton for each target: the targets, and the byte columns."""
    order = np.argsort(target.astype(np.min_scalar_type(target.max(initial=0))), kind="stable")
    target, paths, weights = target[order], paths[order], weights[order]
    firsts = np.flatnonzero(np.concatenate(([True], np.diff(target) != 0))) if len(target) else order
    row = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(target))))
    lengths = (paths >= 0).sum(axis=1, dtype=np.uint8)
    shared = np.zeros(len(paths), np.uint8)
    shared[1:] = np.cumprod(paths[1:] == paths[:-1], axis=1, dtype=np.uint8).sum(axis=1, dtype=np.uint8)
    shared[firsts] = 0
    places = np.arange(paths.shape[1], dtype=np.uint8)
    new = (places >= shared[:, None]) & (places < lengths[:, None])
    used, labels = np.unique(np.repeat(row, new.sum(axis=1)) * len(words) + paths[new], return_inverse=True)
    word_row, used = used // max(len(words), 1), used % max(len(words), 1)
    ended = pc.binary_join_element_wise(words, pa.scalar(bytes([_END]), pa.large_binary()), pa.scalar(b"", pa.large_binary()))
    data, ends = _content(ended.take(pa.array(used)))
    word_firsts = np.searchsorted(word_row, np.arange(len(firsts) + 1))
    label_firsts = np.concatenate(([0], np.cumsum(new.sum(axis=1))))[np.append(firsts, len(target))]
    labels = labels - np.repeat(word_firsts[:-1], np.diff(label_firsts))

    def column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        return _strings(np.ascontiguousarray(values).view(np.uint8), np.diff(starts) * values.itemsize).cast(pa.binary())

    entry_firsts = np.append(firsts, len(target))
    large = weights >= 255  # most weights fit one byte, and most labels two
    columns = [
        column((labels & 0xFFFF).astype(np.uint16), label_firsts),
        column((labels >> 16).astype(np.uint16), label_firsts),
        column(shared << 4 | lengths, entry_firsts),
        column(np.minimum(weights, 255).astype(np.uint8), entry_firsts),
        column(weights[large].astype(np.int64), np.concatenate(([0], np.cumsum(large)))[entry_firsts]),
        column(data, ends[word_firsts]),
    ]
    return target[firsts], columns


def _unpack(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All automata over one alphabet: the words, and each path, weight and row number."""
    whole = {name: _content(table[name].combine_chunks()) for name in _FIELDS}
    read = lambda name, kind: np.ascontiguousarray(whole[name][0]).view(kind)
    letters = whole["words"][0] != _END
    word_ends = np.flatnonzero(~letters)
    words, codes = _alphabet(_strings(whole["words"][0][letters], np.diff(word_ends, prepend=-1) - 1))
    labels = read("low_labels", np.uint16) + (read("high_labels", np.uint16).astype(np.int32) << 16)
    labels += np.repeat(np.searchsorted(word_ends, whole["words"][1][:-1]).astype(np.int32), np.diff(whole["low_labels"][1]) // 2)
    weights = read("weights", np.uint8).astype(np.int64)
    weights[weights == 255] = read("large_weights", np.int64)
    shapes = read("shapes", np.uint8)
    shared, lengths = shapes >> 4, shapes & 15
    width = int(lengths.max(initial=1))
    paths = np.full((len(lengths), width), -1, np.int32)
    places = np.arange(width, dtype=np.uint8)
    paths[(places >= shared[:, None]) & (places < lengths[:, None])] = codes[labels]
    entries = np.arange(len(lengths), dtype=np.int32)
    for place in places:  # a shared label is that of the last path that brought one
        last = np.maximum.accumulate(np.where(shared <= place, entries, np.int32(0)))
        paths[:, place] = np.where(place < lengths, paths[last, place], np.int32(-1))
    return words, paths, weights, np.repeat(np.arange(len(table)), np.diff(whole["shapes"][1]))


def _wider(paths: np.ndarray, width: int) -> np.ndarray:
    return np.pad(paths, ((0, 0), (0, width - paths.shape[1])), constant_values=-1)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Bytes, limits and languages of the texts; long texts are cut where a piece ends."""
    for chunk in text_chunks(batch.column(0), CHUNK_BYTES):
        data, langs = fold_case(chunk.data), batch.column(1).slice(chunk.first, chunk.last - chunk.first)
        if len(data) <= CHUNK_BYTES:
            yield data, chunk.limits, langs
            continue
        start = 0
        while start < len(data):
            middle = min(start + CHUNK_BYTES, len(data))
            ends = np.flatnonzero(_PIECE_ENDS[data[start:middle]])
            later = middle
            while not len(ends) and later < len(data):  # a piece longer than a chunk stays whole
                later = min(later + CHUNK_BYTES, len(data))
                ends = np.flatnonzero(_PIECE_ENDS[data[start:later]])
            end = len(data) if later == len(data) and (middle == len(data) or not len(ends)) else start + int(ends[-1]) + 1
            yield data[start:end], np.array([0, end - start]), langs
            start = end


def _phrases(data: np.ndarray, limits: np.ndarray, langs: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of the texts, and their distinct phrases of up to ``longest`` words with counts.

    The path of a language alone counts all of its words.
    """
    breaks = _PIECE_ENDS[data]
    inside = ~(breaks | (data == 32) | (data == 9))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first_bytes = limits[:-1][np.diff(limits) > 0]
    begins[first_bytes] = inside[first_bytes]
    starts = np.flatnonzero(begins)
    row = np.searchsorted(limits, starts, side="right") - 1
    piece = np.cumsum(breaks)[starts] + row  # grows with every break and every text
    filled = np.concatenate(([0], np.cumsum(inside)))
    sizes = np.diff(np.append(filled[starts], filled[-1]))
    words, codes = _alphabet(pa.concat_arrays([_strings(data[inside], sizes), langs.cast(pa.large_binary())]))
    codes, lang_codes = codes[: len(starts)], codes[len(starts) :]

    # level by level: each phrase is its first words, by their number in the level above, and a word
    state, at = lang_codes[row].astype(np.int64), np.arange(len(starts))
    used, state, weights = np.unique(state, return_inverse=True, return_counts=True)
    levels = [(np.zeros(len(used), np.int64), used, weights)]
    for n in range(longest):
        at = at[at + n < len(starts)]
        at = at[piece[at + n] == piece[at]]
        keys, following, weights = np.unique(state[at] * len(words) + codes[at + n], return_inverse=True, return_counts=True)
        levels.append((keys // max(len(words), 1), keys % max(len(words), 1), weights))
        state[at] = following
    return words, *_in_order(levels)


def _in_order(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Paths and weights with each path right after the one that it continues."""
    sizes = [np.ones(len(labels), np.int64) for _, labels, _ in levels]  # a path and all that continue it
    for n in range(len(levels) - 1, 0, -1):
        sizes[n - 1] += np.bincount(levels[n][0], sizes[n], len(sizes[n - 1])).astype(np.int64)
    paths = np.full((sum(map(len, sizes)), len(levels)), -1, np.int32)
    weights = np.zeros(len(paths), np.int64)
    places, above = np.zeros(1, np.int64) - 1, np.zeros((1, 0), np.int32)
    for (parents, labels, own), size in zip(levels, sizes):
        before = np.cumsum(size) - size
        first = np.searchsorted(parents, np.arange(len(places)))  # each parent's first continuation
        places = places[parents] + 1 + before - before[np.minimum(first, len(before) - 1)][parents] if len(before) else before
        above = np.column_stack([above[parents], labels.astype(np.int32)])
        paths[places, : above.shape[1]] = above
        weights[places] = own
    return paths, weights


def _build(ranges: int, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, limits, langs in _texts(batch):
                words, paths, counts = _phrases(data, limits, langs, longest)
                targets, columns = _pack(words, paths, counts, _ranges(words, paths, ranges))
                yield pa.record_batch([pa.array(targets), *columns], names=["range", *_FIELDS])

    return build


def _table(targets: np.ndarray, columns: list[pa.Array], **more: pa.Array) -> pa.Table:
    return pa.table({"range": pa.array(targets), **more, **dict(zip(_FIELDS, columns))})


def _merge(least: int) -> Callable[[pa.Table], pa.Table]:
    """Unite the automata of one range; phrases below ``least`` go, as no score needs them."""

    def merge(table: pa.Table) -> pa.Table:
        words, paths, weights, _ = _unpack(table)
        paths, weights = _union(paths, weights, len(words))
        kept = (weights >= least) | ((paths >= 0).sum(axis=1) == 1)
        own = table["range"][0].as_py()
        return _table(*_pack(words, paths[kept], weights[kept], np.full(kept.sum(), own)))

    return merge


def _cuts(paths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases that can be cut after their first k words, and the two parts of each."""
    chosen = np.flatnonzero((paths >= 0).sum(axis=1) > k + 1)
    first = paths[chosen].copy()
    first[:, k + 1 :] = -1
    rest = np.column_stack([paths[chosen, :1], paths[chosen, k + 1 :]])
    return chosen, first, _wider(rest, paths.shape[1])


def _ask(ranges: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """All parts of a range's phrases, sent to the ranges that own them."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(i, 1)])
                words, paths, _, _ = _unpack(row)
                langs = paths[(paths >= 0).sum(axis=1) > 2].copy()
                langs[:, 1:] = -1
                parts = np.concatenate([langs, *(p for k in range(1, paths.shape[1] - 1) for p in _cuts(paths, k)[1:])])
                parts, none = _union(parts, np.zeros(len(parts), np.int64), len(words))
                targets, columns = _pack(words, parts, none, _ranges(words, parts, ranges))
                asking = pa.array(np.full(len(targets), row["range"][0].as_py()))
                yield pa.record_batch([pa.array(targets), asking, *columns], names=["range", "asking", *_FIELDS])

    return ask


def _answer(counts: pa.Table, asked: pa.Table) -> pa.Table:
    """Compose the counts of a range with what other ranges ask for."""
    if not len(asked):
        return pa.table({"range": pa.array([], pa.int64()), **{name: pa.array([], pa.binary()) for name in _FIELDS}})
    words, paths, weights, row = _unpack(pa.concat_tables([counts.select(_FIELDS), asked.select(_FIELDS)]))
    _, same = np.unique(_keys(paths, len(words)), return_inverse=True)
    weights = _sums(same, weights)[same]
    wanted = row >= len(counts)
    asking = asked["asking"].to_numpy()[row[wanted] - len(counts)]
    return _table(*_pack(words, paths[wanted], weights[wanted], asking))


def _sums(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Exact integer sums of the values of each group."""
    out = np.zeros(groups.max(initial=-1) + 1, np.int64)
    np.add.at(out, groups, values)
    return out


def _score(counts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each phrase of a range with its count, its language's words, and the counts of its parts."""
    if not len(counts) or not len(answers):
        none = pa.array([], pa.int64())
        return pa.table({"lang": pa.array([], pa.string()), "words": pa.array([], pa.list_(pa.string())), "a": none, "n": none, "lefts": pa.array([], pa.list_(pa.int64())), "rights": pa.array([], pa.list_(pa.int64()))})
    words, paths, weights, row = _unpack(pa.concat_tables([counts.select(_FIELDS), answers.select(_FIELDS)]))
    phrases = (row < len(counts)) & ((paths >= 0).sum(axis=1) > 2)
    known, known_weights = paths[row >= len(counts)], weights[row >= len(counts)]
    paths, a = paths[phrases], weights[phrases]

    def count_of(parts: np.ndarray) -> np.ndarray:
        _, same = np.unique(_keys(np.concatenate([known, parts]), len(words)), return_inverse=True)
        value = np.zeros(same.max(initial=-1) + 1, np.int64)
        value[same[: len(known)]] = known_weights
        return value[same[len(known) :]]

    lengths = (paths >= 0).sum(axis=1)
    lefts, rights = np.zeros((2, len(paths), paths.shape[1]), np.int64)
    for k in range(1, paths.shape[1] - 1):
        chosen, first, rest = _cuts(paths, k)
        lefts[chosen, k - 1], rights[chosen, k - 1] = count_of(first), count_of(rest)
    langs = np.full_like(paths, -1)
    langs[:, 0] = paths[:, 0]
    text = lambda codes: words.take(pa.array(codes)).cast(pa.binary()).cast(pa.string())
    lists = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), values)
    places = np.arange(paths.shape[1])
    in_phrase, in_cuts = (places > 0) & (places < lengths[:, None]), places < lengths[:, None] - 2
    return pa.table({
        "lang": text(paths[:, 0]),
        "words": lists(text(paths[in_phrase]), lengths - 1),
        "a": pa.array(a),
        "n": pa.array(count_of(langs)),
        "lefts": lists(pa.array(lefts[in_cuts]), lengths - 2),
        "rights": lists(pa.array(rights[in_cuts]), lengths - 2),
    })


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur ``least`` times or more.

    Columns: lang, words, a (its count), n (all words of the language), and the counts of its
    parts for a cut after 1, 2, ... words, as lefts and rights.  Text is compared with A-Z as
    a-z.  Phrases do not cross punctuation or line breaks.  Null texts are empty, and a
    null language is ``und``.  Memory holds one chunk of text, or one piece if that is longer.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    shards = texts.mapInArrow(_build(ranges, longest), f"range long, {_AUTOMATON}")
    counts = stored(shards.groupBy("range").applyInArrow(_merge(least), f"range long, {_AUTOMATON}"), "phrase-automata")
    asked = counts.mapInArrow(_ask(ranges), f"range long, asking long, {_AUTOMATON}")
    answers = counts.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(_answer, f"range long, {_AUTOMATON}")
    scored = counts.groupBy("range").cogroup(answers.groupBy("range")).applyInArrow(
        _score, "lang string, words array<string>, a long, n long, lefts array<long>, rights array<long>"
    )
    return scored


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, absorbed_percent: int = 50, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    floor(1000000 * a * a / (l * r)); its lowest-scoring cut counts.  A phrase is left out if
    ``absorbed_percent`` of its occurrences or more lie in one longer phrase.  Ties go to
    the larger count, then to the phrase that comes first in byte order.
    """
    found = stored(phrase_counts(docs, longest, least, text_col, lang_col), "phrase-counts")
    inner = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), F.lit(longest)), lambda size: F.transform(F.sequence(F.lit(1), F.size("words")), lambda i: F.slice("words", i, size)))),
        lambda part: (F.size(part) >= 2) & (F.size(part) < F.size("words")),
    )
    longer = found.filter(F.size("words") > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(F.max("a").alias("within"))
    absorbed = longer.join(found, ["lang", "words"]).filter(F.col("within") * 100 >= F.col("a") * absorbed_percent).select("lang", "words")

    exact = lambda count: count.cast("decimal(16,0)")  # products may pass 64 bits
    score = lambda l, r: F.call_function("div", exact(F.col("a")) * exact(F.col("a")) * F.lit(1000000), exact(l) * exact(r))
    places = F.sequence(F.lit(0), F.size("lefts") - 1)
    cuts = F.transform(places, lambda k: F.struct(score(F.get("lefts", k), F.get("rights", k)).alias("score"), k.alias("k")))
    scored = found.join(absorbed, ["lang", "words"], "left_anti").withColumn("worst", F.array_min(cuts))
    scored = scored.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        "a",
        F.get("lefts", F.col("worst.k")).alias("l"),
        F.get("rights", F.col("worst.k")).alias("r"),
        "n",
        F.col("worst.score").alias("score"),
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
