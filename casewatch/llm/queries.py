"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads whole tables: ``documents`` (doc_id,
text, lang, source), ``labels`` (doc_id, quality, toxic) or ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch.llm.collocations import collocations
from casewatch.llm.decontamination import benchmark_hits
from casewatch.llm.exact_duplicates import exact_duplicates
from casewatch.llm.kneser_ney import fit_sequence_model, text_scores
from casewatch.llm.language import fit_language_model, language_of
from casewatch.llm.near_duplicates import near_duplicate_groups
from casewatch.llm.pieces import decoded_text, fit_encoder, piece_ids, read_vocabulary
from casewatch.llm.quality import fit_quality_model, quality_of
from casewatch.llm.secrets import secret_spans
from casewatch.llm.token_counts import token_counts
from casewatch.llm.toxicity import fit_toxicity_model, toxicity_of


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which copy of its text stays, and how many copies there are."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest doc_id that similar texts connect it to."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items."""
    hits = benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _fold(buckets: int):
    """The evaluation fold of a row, from a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; fold 2 of 4 is held out from fitting."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_language_model(docs.filter(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document; fold 0 of 5 is held out from fitting."""
    docs = _table(spark, tables_dir, "documents")
    training = docs.filter(_fold(5) != 0)
    labels = _table(spark, tables_dir, "labels").filter(_fold(5) != 0)
    model = fit_toxicity_model(training, labels, fit_language_model(training))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document; fold 1 of 3 is held out from fitting."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").filter(_fold(3) != 1)
    model = fit_quality_model(docs.filter(_fold(3) != 1), labels)
    scored = docs.select("doc_id", (_fold(3) == 1).alias("held_out"), quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document; each document is a repository, its source the owner."""
    found = secret_spans(_table(spark, tables_dir, "documents"), owner=F.col("source"))
    named = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    of = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda x: x["kind"] != "opaque")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(named(known), 256).alias("base_sha256"),
        named("spans").alias("spans"),
        F.size(F.filter("spans", lambda x: x["live"])).cast("long").alias("n_live"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of each document, and whether it exceeds a context of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = token_counts(_table(spark, tables_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of each document; fold 1 of 5 is held out from counting."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_sequence_model(docs.filter(_fold(5) != 1))
    scored = docs.select("doc_id", (_fold(5) == 1).alias("held_out"), text_scores(F.col("text"), model).alias("found"))
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known", tokens, "found.base_score", "found.score")


def encode_documents(docs: DataFrame) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives the text back."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.select("doc_id", "text", piece_ids(F.col("text"), fit_encoder(docs, vocabulary)).alias("ids"))
    same = decoded_text(F.col("ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", same.alias("round_trip"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`encode_documents` over the documents table."""
    return encode_documents(_table(spark, tables_dir, "documents"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents table."""
    return collocations(_table(spark, tables_dir, "documents"))
