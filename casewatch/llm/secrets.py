"""Find credentials in texts, and tell live-looking ones from copied examples.

Patterns find candidates in whole texts.  How widely a value is spread then decides what it
looks like: a key that many owners hold in many repositories is an example that people
copy, while one that a single owner holds may be live.  Only hashes of the values are
compared, never the values themselves.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch.llm.storage import stored

KINDS = ("assign", "access", "hex", "opaque")  # the last is reported only if live-looking
COPIED_OWNERS = 3  # held by so many owners, a value is a copied example
COPIED_REPOSITORIES = 100  # and so is one in so many repositories, even of a single owner

# The first runs on text with A-Z as a-z.  Lengths are checked on whole matches, so a match
# that is too short still uses up its characters.
_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(rb"[0-9a-f]{16,}")
_OPAQUE = re.compile(rb"[A-Za-z0-9_-]{24,}")
_ASSIGN_LENGTH = 12

_SPANS = "array<struct<start:bigint,end:bigint,kind:string,repositories:bigint,owners:bigint,live:boolean>>"
_FOUND = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64())]))


def _value_hash(value: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(value, digest_size=8).digest(), "little", signed=True)


def find_spans(text: bytes) -> list[tuple[int, int, int, int]]:
    """(kind, start, end, value hash) of each candidate, by start then kind, in code points."""
    found = []
    for match in _ASSIGN.finditer(text.lower()):
        if match.end(1) - match.start(1) >= _ASSIGN_LENGTH:
            found.append((match.start(), 0, match.end(), text[match.start(1) : match.end(1)]))
    for kind, pattern in ((1, _ACCESS), (2, _HEX)):
        found += [(m.start(), kind, m.end(), m.group()) for m in pattern.finditer(text)]
    for match in _OPAQUE.finditer(text):
        value = match.group()
        mixed = re.search(rb"[a-z]", value) and re.search(rb"[A-Z]", value) and len(re.findall(rb"[0-9]", value)) >= 4
        if mixed and not any(start < match.end() and match.start() < end for start, _, end, _ in found):
            found.append((match.start(), 3, match.end(), value))
    if not found:
        return []
    found.sort(key=lambda x: x[:2])
    points, at, count = {}, 0, 0
    for place in sorted({x for start, _, end, _ in found for x in (start, end)}):
        count += len(text[at:place].decode())
        at, points[place] = place, count
    return [(kind, points[start], points[end], _value_hash(value)) for start, kind, end, value in found]


def _spans_of(texts: pa.Array) -> pa.Array:
    names = ("kind", "start", "end", "value")
    rows = (find_spans(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts)
    return pa.array([[dict(zip(names, span)) for span in row] for row in rows], _FOUND)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: Column | None = None, owner: Column | None = None) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of structs by start, then kind.

    A span has its kind, start and end (code points, end exclusive), the number of distinct
    ``repositories`` and ``owners`` that hold its value, and ``live``: whether fewer than
    COPIED_OWNERS owners and COPIED_REPOSITORIES repositories do.  The repository defaults to the document and the owner to the
    repository; a null one counts as one more.  Strings of kind ``opaque`` match no known
    format, so they are listed only if they are live.  Null is an empty text.
    """
    spans = F.arrow_udf(_spans_of, "array<struct<kind:int,start:long,end:long,value:long>>")
    repository = F.col(id_col) if repository is None else repository
    owner = repository if owner is None else owner
    name = lambda c: F.coalesce(c.cast("string"), F.lit("\0"))
    found = docs.select(F.col(id_col).alias("doc_id"), name(repository).alias("repository"), name(owner).alias("owner"), spans(F.col(text_col).cast("string")).alias("found"))
    found = stored(found.withColumn("content", F.xxhash64("found")), "secret-candidates")
    row = ["doc_id", "repository", "owner", "content"]  # equal rows share one result
    each = found.filter(F.size("found") > 0).select(*row, F.inline("found")).distinct()
    spread = each.groupBy("value").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    live = (F.col("owners") < COPIED_OWNERS) & (F.col("repositories") < COPIED_REPOSITORIES)
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    span = F.struct("start", F.col("kind").alias("order"), "end", name.alias("kind"), "repositories", "owners", live.alias("live"))
    judged = each.join(spread, "value").filter((F.col("kind") < KINDS.index("opaque")) | live)
    judged = judged.groupBy(*row).agg(F.sort_array(F.collect_list(span)).alias("spans")).select(*(F.col(c).alias(f"of_{c}") for c in row), "spans")
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in row]
    spans = F.transform("spans", lambda x: x.dropFields("order"))
    return found.join(judged, same, "left").select("doc_id", F.coalesce(spans, F.array().cast(_SPANS)).alias("spans"))
