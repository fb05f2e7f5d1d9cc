"""Exact deduplication of whole texts with counting quotient filters.

1. Each partition hashes its texts and keeps the 64-bit fingerprints as a counting quotient
   filter: a fingerprint's high bits (the quotient) choose a block, and the block lists the
   remaining bits in order with their counts.
2. Filters merge without loss: for each block, the sorted remainders of all partitions are
   merged and the counts of equal ones added.
3. Only texts whose fingerprint counts above one can have a copy.  They alone are compared
   byte for byte, by grouping on the text itself.

A text with any number of copies is one filter entry a partition and one partly aggregated
row a task, so a large group costs no more than a small one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored, task_count

_FILTER = "block int, remainders binary, counts binary"


def _add_counts(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct fingerprints in order, with their summed counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], fingerprints[1:] != fingerprints[:-1]))) if len(order) else order
    return fingerprints[starts], np.add.reduceat(counts, starts) if len(order) else counts


def _partition_filter(block_bits: int):
    """Build one partition's filter; one row a block, remainders and counts as bytes."""
    shift = np.uint64(64 - block_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for batch in batches]
        if not seen:
            return
        fingerprints = np.concatenate(seen)
        fingerprints, counts = _add_counts(fingerprints, np.ones(len(fingerprints), np.int64))
        blocks = (fingerprints >> shift).astype(np.int32)
        starts = np.flatnonzero(np.concatenate(([True], blocks[1:] != blocks[:-1]))) if len(blocks) else blocks
        ends = np.append(starts[1:], len(blocks))
        remainders = fingerprints << np.uint64(block_bits) >> np.uint64(block_bits)
        yield pa.record_batch(
            [
                pa.array(blocks[starts], pa.int32()),
                pa.array([remainders[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            ],
            names=["block", "remainders", "counts"],
        )

    return build


def _merge_blocks(block_bits: int):
    """Merge one block of all filters and return the fingerprints that count above one."""
    shift = np.uint64(64 - block_bits)

    def merge(table: pa.Table) -> pa.Table:
        block = np.uint64(table.column("block")[0].as_py())
        remainders = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("remainders")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts")])
        remainders, counts = _add_counts(remainders, counts)
        repeated = remainders[counts > 1] | block << shift
        return pa.table({"fingerprint": pa.array(repeated.view(np.int64))})

    return merge


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of the long column ``fingerprint`` that occur more than once, once each."""
    bits = max(4, min(20, (4 * task_count(fingerprints) - 1).bit_length()))
    filters = fingerprints.select("fingerprint").mapInArrow(_partition_filter(bits), _FILTER)
    return filters.groupBy("block").applyInArrow(_merge_blocks(bits), "fingerprint long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Equal texts form a group, of which the row with the largest id stays (``keep_id``).
    Null counts as the empty text.  A null id stays only if its whole group has null ids.
    Rows that repeat both id and text are one document and share its decision.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", F.xxhash64("text"))
    repeated = repeated_fingerprints(rows)
    groups = (
        rows.join(repeated, "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = stored(groups, "equal-texts")
    hashed = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
