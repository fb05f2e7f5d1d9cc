"""Prepare a corpus for training: drop texts without letters, copies, near copies
and leaked benchmark passages, and encode what is left.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/encoded")

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage
before it kept.  All but the last return the columns of ``docs``, with the values unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.decontamination import benchmark_hits
from casewatch.llm.exact_duplicates import exact_duplicates
from casewatch.llm.language import UNDETERMINED, fit_language_model, has_letters, language_of
from casewatch.llm.near_duplicates import near_duplicate_groups
from casewatch.llm.queries import encode_documents
from casewatch.llm.storage import stored

BROADCAST_IDS = 500_000  # up to so many ids go to every task; more are joined by a shuffle


def _digest() -> Column:
    """Tells texts apart whose rows share an id; null counts as the empty text."""
    return F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)


def _identified(docs: DataFrame) -> DataFrame:
    """The texts under a ``row_id`` of doc_id and digest, which sorts by doc_id, nulls last."""
    missing = F.when(F.col("doc_id").isNull(), 1).when(F.col("doc_id").isNotNull(), 0)
    return docs.select(F.struct(missing.alias("missing"), "doc_id", _digest().alias("digest")).alias("row_id"), "text")


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join to rows of doc_id and digest; a null id equals a null id."""
    rows = stored(rows.select(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest")).distinct(), "decided-rows")
    small = rows.count() <= BROADCAST_IDS
    same = docs["doc_id"].eqNullSafe(rows["of_id"]) & (_digest() == rows["of_digest"])
    return docs.join(F.broadcast(rows) if small else rows, same, how)


def _one_each(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row of each document that is ``kept``; decisions have doc_id, digest and kept."""
    rows = stored(decisions.groupBy("doc_id", "digest").agg(F.first("kept").alias("kept"), F.count("*").alias("n")).filter("not kept or n > 1"), "decisions")
    single = _matching(docs, rows, "left_anti")
    repeated = rows.filter("kept")
    if repeated.isEmpty():
        return single
    again = _matching(docs, repeated, "left_semi").withColumn("_digest", _digest())
    return single.unionByName(again.dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def drop_undetermined(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, of which no language can be told.

    If no document is labelled with its language, the letters alone decide.
    """
    model = fit_language_model(docs)
    if not model.names:
        return docs.filter(has_letters(F.col("text")))
    return docs.filter(language_of(F.col("text"), model)["lang"] != UNDETERMINED)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest doc_id."""
    return _one_each(docs, exact_duplicates(docs).select("doc_id", F.col("text_sha256").alias("digest"), "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts, the one with the smallest doc_id."""
    groups = near_duplicate_groups(_identified(docs), "row_id")
    return _one_each(docs, groups.select("doc_id.doc_id", "doc_id.digest", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    hits = benchmark_hits(_identified(docs), items, "row_id")
    return _matching(docs, hits.filter("contaminated").select("doc_id.*"), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document: doc_id, n_pieces, ids, round_trip."""
    return encode_documents(docs)


STAGES = [
    ("language", drop_undetermined),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
