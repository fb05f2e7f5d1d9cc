"""Document fingerprints: weighted SimHash, and search by permuted block tables.

Each word of a text has a 64-bit hash and a weight, and votes with that weight on each of the
64 bits: for one if its hash has the bit set, for zero otherwise.  The fingerprint holds the
winners, so texts that share most of their weight differ in few bits.

Words count less the more often the corpus uses them.  Their counts are kept by hash bucket,
which bounds the table at ``BUCKETS`` rows however large the vocabulary is.

To find fingerprints within some bits of each other, the bits are cut into blocks.  A
difference of ``radius`` bits touches at most ``radius`` blocks, so the others agree; one
table for each choice of agreeing blocks turns the search into an equi-join.  Everything runs
as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
BUCKETS = 1 << 16
TOP_WEIGHT = 16
COMMON_SHARE = 0.001  # a word that is this share of all words has half the top weight
SPARE_BLOCKS = 3  # blocks that always agree; more give longer keys and more tables

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and a-z


def _terms(docs: DataFrame, *kept: str) -> DataFrame:
    """The hashed words of ``text`` in lower case: the kept columns, first_row, term.

    A text without words is one term as a whole.  ``first_row`` marks one row of each text.
    """
    words = F.array_remove(F.split(F.lower("text"), _BETWEEN_WORDS), "")
    rows = docs.withColumn("text_key", F.xxhash64("text")).select("text_key", *kept, F.posexplode_outer(words).alias("at", "word"))
    term = F.when(F.col("word").isNull(), F.col("text_key")).otherwise(F.xxhash64("word"))
    return rows.select("text_key", *kept, (F.coalesce("at", F.lit(0)) == 0).alias("first_row"), term.alias("term"))


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _bucket(term: str) -> Column:
    return F.pmod(F.col(term), F.lit(BUCKETS))


def term_weights(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The weight of each hash bucket of words: (bucket, weight), at most ``BUCKETS`` rows.

    An empty table gives no rows; all words then have the top weight.
    """
    terms = _terms(docs.select(_text(text_col).alias("text")))
    counts = terms.groupBy(_bucket("term").alias("bucket")).agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    weight = F.round(TOP_WEIGHT * COMMON_SHARE / (COMMON_SHARE + share))
    return counts.select("bucket", F.greatest(weight, F.lit(1)).cast("long").alias("weight"))


def fingerprints(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (a long, 64 bits).

    ``weights`` come from :func:`term_weights`.  Equal texts have equal fingerprints, and null
    counts as the empty text.  A text may have up to 2**27 words; they are counted one by one,
    never gathered.  The id can be of any type, may be null and may repeat.
    """
    terms = _terms(docs.select(F.col(id_col).alias("doc_id"), _text(text_col).alias("text")), "doc_id")
    weighted = terms.join(F.broadcast(weights), _bucket("term") == F.col("bucket"), "left")
    weight = F.coalesce("weight", F.lit(TOP_WEIGHT).cast("long"))
    # each sum counts two bits: bit i in its lower half, bit i + 32 in its upper half
    half = BITS // 2
    pair = F.lit((1 << half) + 1)
    votes = [F.sum(F.shiftrightunsigned("term", i).bitwiseAND(pair) * weight).alias(f"votes_{i}") for i in range(half)]
    # rows that repeat id and text multiply all votes alike, which changes no winner
    counted = weighted.groupBy("doc_id", "text_key").agg(F.count_if("first_row").alias("copies"), F.sum(weight).alias("all"), *votes)

    def bit(i: int) -> Column:
        both = F.col(f"votes_{i % half}")
        ones = F.shiftrightunsigned(both, half) if i >= half else both.bitwiseAND(F.lit((1 << half) - 1))
        value = (1 << i) - (1 << BITS if i == BITS - 1 else 0)
        return F.when(ones * 2 > F.col("all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    found = counted.select("doc_id", "copies", reduce(Column.bitwiseOR, [bit(i) for i in range(BITS)]).alias("fingerprint"))
    return found.select("doc_id", "fingerprint", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")


def differing_bits(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits that two fingerprints have in common, 0 to 1."""
    return 1 - differing_bits(a, b) / BITS


def _block_masks(radius: int) -> list[int]:
    """For each table, the bits of the blocks that must agree, as a signed long."""
    blocks = radius + SPARE_BLOCKS
    limits = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(limits, limits[1:])]
    sums = [sum(chosen) for chosen in combinations(masks, SPARE_BLOCKS)]
    return [x - (1 << BITS) if x >> (BITS - 1) else x for x in sums]


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs within ``radius`` bits: fingerprint (a query), near, distance.

    Both tables have a column ``fingerprint``; repeated and null values count once and never.
    A query that is in the index finds itself, at distance 0.
    """
    masks = _block_masks(radius)

    def keyed(table: DataFrame, name: str) -> DataFrame:
        own = table.select(F.col("fingerprint").alias(name)).filter(F.col(name).isNotNull()).distinct()
        keys = F.array(*[F.struct(F.lit(i).alias("number"), F.col(name).bitwiseAND(F.lit(m).cast("long")).alias("key")) for i, m in enumerate(masks)])
        return own.select(name, F.explode(keys).alias("block"))

    pairs = keyed(queries, "fingerprint").join(keyed(index, "near"), "block")
    distance = differing_bits(F.col("fingerprint"), F.col("near"))
    changed = F.col("fingerprint").bitwiseXOR(F.col("near"))
    # a pair meets in several tables; it counts in the first of them
    first = F.coalesce(*[F.when(changed.bitwiseAND(F.lit(m).cast("long")) == 0, i) for i, m in enumerate(masks)])
    return pairs.filter((distance <= radius) & (F.col("block.number") == first)).select("fingerprint", "near", distance.alias("distance"))
