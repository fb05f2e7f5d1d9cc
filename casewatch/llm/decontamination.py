"""Find benchmark passages in documents: an exact containment join on word windows.

A window is ten consecutive words of a benchmark item (all of them, if it has fewer).  A
document word inside any occurrence of a window is *hit*.

A window must occur whole, so one of its words is enough as a prefix: each window waits on
its rarest word, by how often the documents use it.  Document words meet the windows that
wait on them in an equi-join; the window's offset then fixes where it would start.  It is
dropped if it would begin before the text or end after it, and otherwise compared word by
word.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored

WINDOW_WORDS = 10
BROADCAST_WINDOWS = 100_000  # more windows than this are joined by a shuffle instead

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and a-z


def words_of(text):
    """The words of a text column with A-Z as a-z; null has none."""
    words = F.split(F.translate(text, _UPPER, _LOWER), _BETWEEN_WORDS)
    return F.coalesce(F.array_remove(words, ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """The distinct windows of the items: item_id, window (an array of words)."""
    words = items.select(F.col(item_col).alias("item_id"), words_of(F.col(text_col).cast("string")).alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW_WORDS + 1, F.lit(1)))
    return words.select("item_id", F.explode(starts).alias("at"), "words").select(
        "item_id", F.slice("words", F.col("at"), WINDOW_WORDS).alias("window")
    ).distinct()


def _anchored(windows: DataFrame, words: DataFrame, small: bool) -> DataFrame:
    """Each distinct window with its rarest word and that word's offset."""
    distinct = windows.select("window").distinct()
    vocabulary = distinct.select(F.explode("window").alias("word")).distinct()
    used = words.join(F.broadcast(vocabulary) if small else vocabulary, "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    places = distinct.select("window", F.posexplode("window").alias("offset", "word")).join(used, "word")
    # a window with a word that no document uses cannot occur, and one that repeats its
    # rarest word waits on the first of them
    whole = places.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("uses", "word", "offset")).alias("rarest"))
    return whole.filter(F.col("n") == F.size("window")).select("window", F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"))


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids (sorted), contaminated.

    ``item_ids`` lists the items of which a window occurs.  Null and empty texts have no
    words and no hits.  Rows that repeat both id and text get equal results.
    """
    windows = stored(item_windows(items, item_col, item_text_col), "benchmark-windows")
    small = windows.count() <= BROADCAST_WINDOWS
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words"))
    anchors = stored(_anchored(windows, texts.select(F.explode("words").alias("word")), small), "benchmark-anchors")

    found = texts.select("doc_id", "text_key", "words", F.posexplode("words").alias("at", "word"))
    n_words = F.size("words")
    if not small:  # carry only the words around each position through the shuffle
        first = F.greatest(F.col("at") - WINDOW_WORDS + 1, F.lit(0))
        found = found.select("doc_id", "text_key", F.slice("words", first + 1, 2 * WINDOW_WORDS).alias("near"), first.alias("first"), n_words.alias("n"), "at", "word")
    start = F.col("at") - F.col("offset")
    length = F.size("window")
    joined = found.join(F.broadcast(anchors) if small else anchors, "word").filter(start >= 0)
    if small:
        inside = joined.filter(start + length <= n_words).filter(F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    else:
        inside = joined.filter(start + length <= F.col("n")).filter(F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, length) == F.col("window"))
    inside = stored(inside.select("doc_id", "text_key", start.alias("start"), length.alias("length"), "window").distinct(), "benchmark-matches")

    positions = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")
    hit = inside.select("doc_id", "text_key", positions).distinct().groupBy("doc_id", "text_key").agg(F.count("*").alias("n_hit"))
    of_items = inside.select("doc_id", "text_key", "window").distinct().join(windows, "window")
    of_items = of_items.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = hit.select(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "n_hit")
    found = hit.join(of_items, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")))
    found = found.select("found_id", "found_key", "n_hit", "item_ids")
    counted = texts.select("doc_id", "text_key", n_words.cast("long").alias("n_words"))
    same = (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return counted.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
