"""Usual forms of misspelt place names, found by an equi-join over distinct names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EDITS = 2  # characters inserted, deleted or replaced between a name and its usual form
SHORT_NAME = 8  # names with fewer characters may differ in one only


@F.arrow_udf(StringType())
def _composed(names: pa.Array) -> pa.Array:
    return pa.array([unicodedata.normalize("NFC", name) for name in names.to_pylist()], pa.string())


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Begin (from 0) and size of segment i of a name of that length."""
    begin = F.floor(length * i / (EDITS + 1)).cast("int")
    return begin, F.floor(length * (i + 1) / (EDITS + 1)).cast("int") - begin


def usual_forms(counts: DataFrame) -> DataFrame:
    """The usual form of each name: scope, name, usual.

    ``counts`` has one row per scope and name, with its ``cases``.  A name's usual form is the
    most frequent name of its scope within ``EDITS`` edits, itself included; the first by
    code point on a tie.  Case and Unicode composition make no difference.

    Of a name cut into one segment more than there may be edits, one segment must survive them,
    shifted by as many places at most.  Names are joined on such segments, and only those
    pairs are compared.
    """
    named = counts.withColumn("form", F.upper(_composed("name")))
    # the most frequent spelling of each form stands for all of them
    rank = F.struct((-F.col("cases")).alias("rank"), "name")
    forms = named.groupBy("scope", "form").agg(F.min(rank).alias("best")).withColumn("length", F.char_length("form"))

    def segments() -> Column:
        parts = []
        for i in range(EDITS + 1):
            begin, size = _segment(F.col("length"), i)
            parts.append(F.struct(F.lit(i).alias("i"), F.substring("form", begin + 1, size).alias("text")))
        return F.array(*parts)

    known = forms.select("scope", F.col("form").alias("other"), F.col("best").alias("other_best"), F.col("length").alias("other_length"), F.inline(segments()))
    probes = forms.select("scope", "form", "length", F.explode(F.sequence(F.greatest(F.col("length") - EDITS, F.lit(0)), F.col("length") + EDITS)).alias("other_length"))
    shifted = []
    for i in range(EDITS + 1):
        begin, size = _segment(F.col("other_length"), i)
        for shift in range(-EDITS, EDITS + 1):
            inside = (begin + shift >= 0) & (begin + shift + size <= F.col("length"))
            shifted.append(F.when(inside, F.struct(F.lit(i).alias("i"), F.substring("form", begin + shift + 1, size).alias("text"))))
    probes = probes.select("scope", "form", "length", "other_length", F.inline(F.array_distinct(F.array_compact(F.array(*shifted)))))
    pairs = probes.join(known, ["scope", "other_length", "i", "text"]).select("scope", "form", "length", "other", "other_best").distinct()
    allowed = F.when(F.col("length") < SHORT_NAME, 1).otherwise(EDITS)
    near = pairs.filter(F.levenshtein("form", "other") <= allowed)
    usual = near.groupBy("scope", "form").agg(F.min("other_best")["name"].alias("usual"))
    return named.join(usual, ["scope", "form"]).select("scope", "name", "usual")


def match_place_names(clean: DataFrame) -> DataFrame:
    """Each pair of department and municipality names with its cases and the usual forms.

    Columns: departamento, municipio, cases, departamento_usual, municipio_usual.  Municipalities
    are matched among those of departments with the same usual form.
    """
    pairs = clean.groupBy("departamento", "municipio").agg(F.count("*").alias("cases"))
    departments = pairs.groupBy(F.lit("").alias("scope"), F.col("departamento").alias("name")).agg(F.sum("cases").alias("cases"))
    departments = usual_forms(departments).select(F.col("name").alias("departamento"), F.col("usual").alias("departamento_usual"))
    placed = pairs.join(departments, "departamento")
    towns = placed.groupBy(F.col("departamento_usual").alias("scope"), F.col("municipio").alias("name")).agg(F.sum("cases").alias("cases"))
    towns = usual_forms(towns).select(F.col("scope").alias("departamento_usual"), F.col("name").alias("municipio"), F.col("usual").alias("municipio_usual"))
    return placed.join(towns, ["departamento_usual", "municipio"]).select("departamento", "municipio", "cases", "departamento_usual", "municipio_usual")
