"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(labelled: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows with a label, spread evenly over the labels.

    A row is chosen by a hash of ``key``, so a rerun chooses the same rows.  Only the row
    count of each label is collected.
    """
    labelled = labelled.filter(F.col(label).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, rows / len(counts) / n)).otherwise(share)
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    return labelled.filter(place < share)
