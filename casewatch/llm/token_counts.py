"""Token counts of texts, with a cache keyed by content and tokenizer version.

A text's digest is joined to the counts stored for the same tokenizer.  Only distinct texts
without a count are encoded, and their counts are appended to the cache, so a later run
over a grown corpus encodes only what is new.

Words between white space are encoded on their own, which gives the same count for a
tokenizer that never joins text across white space; each worker remembers recent words.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.text_bytes import hash_spans, split_words, text_chunks
from casewatch.workspace import shared_dir

_REMEMBERED_WORDS = 400_000
_counters: dict[str, _Counter] = {}


class _Counter:
    """Counts the tokens of words, remembering those seen before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.seen: dict[int, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = [np.zeros(0, np.int64)]
        for chunk in text_chunks(texts):
            words = split_words(chunk, fold=False)
            hashes, firsts, place = np.unique(words.hashes, return_index=True, return_inverse=True)
            counts = [self.seen.get(h) for h in hashes.tolist()]
            new = [i for i, n in enumerate(counts) if n is None]
            if new:
                data = chunk.data.tobytes()
                texts_of_new = [data[words.starts[firsts[i]] : words.ends[firsts[i]]].decode() for i in new]
                if len(self.seen) + len(new) > _REMEMBERED_WORDS:
                    self.seen.clear()
                for i, encoded in zip(new, self.tokenizer.encode_batch_fast(texts_of_new, add_special_tokens=False)):
                    counts[i] = self.seen[int(hashes[i])] = len(encoded)
            sums = np.concatenate(([0], np.cumsum(np.array(counts, np.int64)[place]))) if len(place) else np.zeros(1, np.int64)
            totals.append(sums[words.limits[1:]] - sums[words.limits[:-1]])
        return np.concatenate(totals)


def tokens_in(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens in a text column, without begin, end or added special tokens."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if tokenizer_path not in _counters:
            _counters[tokenizer_path] = _Counter(tokenizer_path)
        return pa.array(_counters[tokenizer_path].count(texts))

    return count(text)


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens.  Null is the empty text.

    ``tokenizer_path`` names a ``tokenizers`` file that every worker can read, for a
    tokenizer that treats white space as a mere separator.  ``cache_path`` is a Parquet
    table that is created on first use; by default, one in the session's shared folder that
    later runs find again.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_path).read_bytes()).hexdigest()
    cache_path = cache_path or f"{shared_dir(spark)}/token-counts"
    spark.createDataFrame([], "digest binary, version string, n_tokens long").write.mode("append").parquet(cache_path)
    cache = lambda: spark.read.schema("digest binary, version string, n_tokens long").parquet(cache_path).filter(F.col("version") == version)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # outer white space never counts, so texts that differ only there share an entry
    content = F.trim(text)
    digest = F.unhex(F.sha2(content, 256))
    rows = docs.select(digest.alias("digest"), content.alias("content"))
    misses = rows.join(cache(), "digest", "left_anti").groupBy("digest").agg(F.first("content").alias("content"))
    counted = misses.select("digest", F.lit(version).alias("version"), tokens_in(F.col("content"), tokenizer_path).alias("n_tokens"))
    counted.write.mode("append").parquet(cache_path)

    known = cache().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")).join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
