"""The stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import pytest

from corpus_pipeline import drop_benchmark_leaks, drop_copies, drop_near_copies, drop_undetermined

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize("lang", [None, "en"])
def test_only_texts_without_letters_are_undetermined(spark, lang):
    rows = [(1, "some text", lang), (2, "12 !", None), (3, None, None), (4, "漢字", None), (5, "", lang)]
    kept = drop_undetermined(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def rows_of(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=str)


def test_rows_that_share_an_id_are_judged_apart(spark, tmp_path):
    make = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    copies = make([(None, "a"), (3, "a"), (None, "b"), (3, "c"), (4, "c")])
    assert rows_of(drop_copies(spark, copies, "")) == [(3, "a"), (4, "c"), (None, "b")]

    long = " ".join(f"w{i}" for i in range(60))
    near = make([(None, long), (1, long + " x"), (2, long + " y"), (2, "apart"), (None, "b")])
    assert rows_of(drop_near_copies(spark, near, "")) == [(1, long + " x"), (2, "apart"), (None, "b")]

    spark.createDataFrame([(1, "leaked words")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaks = make([(None, "some leaked words"), (None, "b"), (2, "leaked words"), (2, "c")])
    assert rows_of(drop_benchmark_leaks(spark, leaks, str(tmp_path))) == [(2, "c"), (None, "b")]


@pytest.mark.parametrize("stage", [drop_copies, drop_near_copies])
def test_one_row_stays_of_repeated_rows(spark, stage):
    """A table that was loaded twice, with one more row."""
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (2, "b"), (None, "c"), (None, None)] * 2 + [(5, "d")]
    kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert rows_of(kept) == sorted(set(rows), key=str)
