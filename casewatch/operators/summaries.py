"""Distinct cases and age percentiles of any range of days, from one small summary per day.

A day's summary holds its exact number of cases, a sketch of its case ids and one of its
ages.  Sketches merge, so a range is answered from the summaries of its days and the cases
are never read again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_SKETCH_BITS = 14  # 2^14 registers: a standard error of 0.8%
AGE_SKETCH_SIZE = 800  # values kept per level: percentiles are off by less than one point


def day_summaries(clean: DataFrame) -> DataFrame:
    """One mergeable summary per report day: fecha_reporte, cases, ids, ages.

    Repeated rows count each time in ``cases`` and ``ages``; null ids are in no sketch.
    """
    # the sketch passes over empty text, so ids go in as hashes
    identity = F.when(F.col("id_de_caso").isNotNull(), F.xxhash64("id_de_caso"))
    return clean.groupBy("fecha_reporte").agg(
        F.count("*").alias("cases"),
        F.hll_sketch_agg(identity, ID_SKETCH_BITS).alias("ids"),
        F.kll_sketch_agg_double("edad_anios", AGE_SKETCH_SIZE).alias("ages"),
    )


def period_summaries(summaries: DataFrame, periods: Mapping[str, tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Answer ranges of days: period, cases, distinct_ids, median_age, p90_age.

    ``periods`` maps names to first and last days, both included; ranges may overlap.  By
    default they are every calendar month (``2021-03``) and year (``2021``), and ``all``.  A
    range without cases has no row.
    """
    day = F.col("fecha_reporte")
    if periods is None:
        names = F.array(F.date_format(day, "yyyy-MM"), F.date_format(day, "yyyy"), F.lit("all"))
    else:
        holds = [F.when(day.between(F.lit(first), F.lit(last)), F.lit(name)) for name, (first, last) in periods.items()]
        names = F.array_compact(F.array(*holds).cast("array<string>"))
    merged = summaries.select(F.explode(names).alias("period"), "cases", "ids", "ages").groupBy("period").agg(
        F.sum("cases").alias("cases"), F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_double("ages", AGE_SKETCH_SIZE).alias("ages")
    )
    age = lambda share: F.kll_sketch_get_quantile_double("ages", F.lit(share))
    return merged.select(
        "period", "cases", F.hll_sketch_estimate("ids").alias("distinct_ids"), age(0.5).alias("median_age"), age(0.9).alias("p90_age")
    )
