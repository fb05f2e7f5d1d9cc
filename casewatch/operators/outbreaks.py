"""How outbreaks develop: active cases, late reports, recovery, unusual days, reproduction.

Every report starts from counts per department, day or delay, made by partial aggregates.
What follows runs over those counts, whose number the calendar bounds, and never over cases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch.operators.reports import age_band, count_by

LONGEST_DELAY = 30  # days from first symptoms to report that delay estimates look at
BASELINE_DAYS = 28  # days that a department's usual level is taken from
SLACK, LIMIT = 0.5, 5.0  # deviations that a day may exceed its level by, and that make an alarm
INFECTIVITY = (0.05, 0.12, 0.17, 0.18, 0.15, 0.12, 0.09, 0.06, 0.04, 0.02)  # 1 to 10 days after a case


def _last_day(clean: DataFrame) -> Column:
    """The latest report date of all cases, as a value."""
    return clean.agg(F.max("fecha_reporte")).scalar()


def _end_of(start: str) -> Column:
    """The earlier of death and recovery; dates before the start are placeholders."""
    after = lambda c: F.when(F.col(c) >= F.col(start), F.col(c))
    return F.least(after("fecha_muerte"), after("fecha_recuperado"))


def active_cases_by_day(clean: DataFrame) -> DataFrame:
    """People ill per department and day: departamento, dia, active.

    A case is ill from its first symptoms (else its report) until the day it ends.  Without
    an end it is ill for as long as the table runs if it is marked active, and left out if
    not.  Each case adds one on its first day and takes one off on its last; running sums of
    these changes give the number on every day.
    """
    start = F.coalesce("fecha_inicio_sintomas", "fecha_reporte")
    cases = clean.withColumn("start", start).withColumn("end", _end_of("start"))
    cases = cases.filter((F.col("end").isNotNull() | (F.col("recuperado") == "Activo")) & ~F.col("start").eqNullSafe(F.col("end")))
    change = lambda day, by: F.struct(F.col(day).alias("dia"), F.lit(by).alias("by"))
    changes = cases.select("departamento", F.inline(F.array(change("start", 1), change("end", -1)))).filter("dia is not null")
    sums = changes.groupBy("departamento", "dia").agg(F.sum("by").alias("by")).filter("by != 0")
    days = Window.partitionBy("departamento").orderBy("dia")
    until = F.coalesce(F.date_sub(F.lead("dia").over(days), 1), F.col("last_day"))
    spans = sums.withColumn("last_day", _last_day(clean)).select("departamento", "dia", F.sum("by").over(days).alias("active"), F.least(until, "last_day").alias("until"))
    spans = spans.filter("active > 0 and dia <= until")
    return spans.select("departamento", F.explode(F.sequence("dia", "until")).alias("dia"), "active")


def delay_adjusted_curve(clean: DataFrame) -> DataFrame:
    """Cases of the latest days, corrected for those not reported yet, as of each month's end.

    Columns: as_of, fecha_inicio_sintomas, reported, expected, final_count.  Older onsets show
    which share of the cases takes how long to be reported; a day's count is divided by the
    share that can have arrived by then.  ``final_count`` is what later reports made of it.
    ``expected`` is null where nothing can have arrived.
    """
    delay = F.datediff("fecha_reporte", "fecha_inicio_sintomas")
    cells = clean.groupBy("fecha_inicio_sintomas", delay.alias("delay")).agg(F.count("*").alias("n")).filter(F.col("delay").between(0, LONGEST_DELAY))
    report_day = F.date_add("fecha_inicio_sintomas", F.col("delay"))
    ends = cells.groupBy(F.trunc(report_day, "month")).agg(F.max(report_day).alias("as_of")).select("as_of")
    as_of_days = ends.agg(F.collect_list("as_of")).scalar()
    known = cells.withColumn("ends", as_of_days).select("*", F.explode(F.filter("ends", lambda day: day >= report_day)).alias("as_of"))

    # how much of what is reported within d days takes exactly d, over onsets at least d days old
    age = F.least(F.datediff("as_of", "fecha_inicio_sintomas"), F.lit(LONGEST_DELAY)).alias("age")
    by_age = known.groupBy("as_of", "delay", age).agg(F.sum("n").alias("n")).filter("age >= 1")
    reached = by_age.select("*", F.explode(F.sequence(F.greatest("delay", F.lit(1)), "age")).alias("d"))
    last_share = (F.sum(F.when(F.col("delay") == F.col("d"), F.col("n")).otherwise(0)) / F.sum("n")).alias("share")
    shares = reached.groupBy("as_of", "d").agg(last_share).groupBy("as_of").agg(F.collect_list(F.struct("d", "share")).alias("shares"))

    onset = F.explode(F.sequence(F.date_sub("as_of", LONGEST_DELAY), "as_of")).alias("fecha_inicio_sintomas")
    reported = known.groupBy("as_of", "fecha_inicio_sintomas").agg(F.sum("n").alias("reported"))
    final = cells.groupBy("fecha_inicio_sintomas").agg(F.sum("n").alias("final_count"))
    rows = ends.select("as_of", onset).join(reported, ["as_of", "fecha_inicio_sintomas"], "left").join(final, "fecha_inicio_sintomas", "left").join(shares, "as_of", "left")
    later = F.filter(F.sort_array(F.coalesce("shares", F.array())), lambda x: x["d"] > F.datediff("as_of", "fecha_inicio_sintomas"))
    arrived = F.aggregate(later, F.lit(1.0), lambda product, x: product * (1 - x["share"]))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return rows.select("as_of", "fecha_inicio_sintomas", count("reported"), F.try_divide(F.coalesce("reported", F.lit(0)), arrived).alias("expected"), count("final_count"))


def recovery_curve(clean: DataFrame) -> DataFrame:
    """Which share is still ill, and which has died, by days since the first symptoms.

    One row per age band and number of days at which a case ended: age_band, dias, at_risk,
    recovered, died, still_ill, died_share.  Open cases count among those at risk for as long
    as they are known to be ill (the product-limit estimate), so they bias neither share.
    """
    cases = clean.filter("fecha_inicio_sintomas is not null").withColumn("end", _end_of("fecha_inicio_sintomas"))
    cases = cases.filter(F.col("end").isNotNull() | (F.col("recuperado") == "Activo")).withColumn("last_day", _last_day(clean))
    dias = F.datediff(F.coalesce("end", "last_day"), "fecha_inicio_sintomas").alias("dias")
    died = F.col("end").eqNullSafe(F.col("fecha_muerte"))
    lengths = cases.groupBy(age_band("edad_anios").alias("age_band"), dias).agg(
        F.count("*").alias("n"), F.count_if(F.col("end").isNotNull() & ~died).alias("recovered"), F.count_if(F.col("end").isNotNull() & died).alias("died")
    )
    band = Window.partitionBy("age_band")
    at_risk = F.sum("n").over(band.orderBy(F.desc("dias")))
    ended = lengths.withColumn("at_risk", at_risk).filter("recovered + died > 0")
    days = band.orderBy("dias")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    shares = ended.withColumn("still_ill", F.product(1 - (F.col("recovered") + F.col("died")) / F.col("at_risk")).over(so_far))
    dying = F.lag("still_ill", 1, 1.0).over(days) * F.col("died") / F.col("at_risk")
    shares = shares.withColumn("dying", dying)
    return shares.select("age_band", "dias", "at_risk", "recovered", "died", "still_ill", F.sum("dying").over(so_far).alias("died_share"))


def unusual_case_days(clean: DataFrame) -> DataFrame:
    """Days on which a department reports clearly more cases than before.

    Columns: departamento, fecha_reporte, count, expected, score.  Each day is compared with
    the mean and spread of the four weeks before it.  What exceeds them by more than half a
    deviation adds up from day to day, so that a lasting small rise is found as well as a
    sudden one; at five deviations the day is unusual, and the sum starts anew.
    """
    counts = count_by(clean, ["departamento", "fecha_reporte"])
    spans = counts.groupBy("departamento").agg(F.min("fecha_reporte").alias("first"), F.max("fecha_reporte").alias("last"))
    calendar = spans.select("departamento", F.posexplode(F.sequence("first", "last")).alias("place", "fecha_reporte"))
    filled = calendar.join(counts, ["departamento", "fecha_reporte"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    before = Window.partitionBy("departamento").orderBy("fecha_reporte").rowsBetween(-BASELINE_DAYS, -1)
    judged = filled.select(
        "departamento", "fecha_reporte", "count", "place",
        F.avg("count").over(before).alias("expected"),
        F.greatest(F.stddev_pop("count").over(before), F.lit(1.0)).alias("spread"),
    ).filter(F.col("place") >= BASELINE_DAYS)
    day = F.struct("fecha_reporte", "count", "expected", ((F.col("count") - F.col("expected")) / F.col("spread") - SLACK).alias("excess"))
    series = judged.groupBy("departamento").agg(F.sort_array(F.collect_list(day)).alias("days"))

    above = lambda score: score > LIMIT + 0.000001
    found = "array<struct<fecha_reporte: date, count: bigint, expected: double, score: double>>"
    nothing = F.struct(F.lit(0.0).alias("score"), F.array().cast(found).alias("found"))

    def judge(state: Column, x: Column) -> Column:
        score = F.greatest(F.when(above(state["score"]), 0.0).otherwise(state["score"]) + x["excess"], F.lit(0.0))
        alarm = F.array(F.struct(x["fecha_reporte"].alias("fecha_reporte"), x["count"].alias("count"), x["expected"].alias("expected"), score.alias("score")))
        return F.struct(score.alias("score"), F.when(above(score), F.concat(state["found"], alarm)).otherwise(state["found"]).alias("found"))

    return series.select("departamento", F.inline(F.aggregate("days", nothing, judge, lambda state: state["found"])))


def reproduction_number(clean: DataFrame, infectivity: Sequence[float] = INFECTIVITY) -> DataFrame:
    """How many people each case infects, per department and day, over the last seven days.

    Columns: departamento, fecha_reporte, cases_7_days, reproduction.  New cases are divided by
    the pressure of earlier ones, each of which infects others on the days after it with the
    weights ``infectivity``.  A number above 1 means a growing wave.  Days without pressure
    have no row.
    """
    week = 7
    # a case presses on the week that ends u days after it with the weights of the days in that week
    pressure = [sum(w for s, w in enumerate(infectivity, 1) if 0 <= u - s < week) for u in range(len(infectivity) + week)]
    effects = F.array(*[F.struct(F.lit(u).alias("u"), F.lit(float(w)).alias("weight")) for u, w in enumerate(pressure)])
    spread = count_by(clean, ["departamento", "fecha_reporte"]).select("departamento", "fecha_reporte", "count", F.inline(effects))
    day = F.date_add("fecha_reporte", F.col("u")).alias("fecha_reporte")
    weeks = spread.groupBy("departamento", day).agg(
        F.sum(F.when(F.col("u") < week, F.col("count")).otherwise(0)).alias("cases_7_days"), F.sum(F.col("count") * F.col("weight")).alias("pressure")
    )
    weeks = weeks.withColumn("last_day", _last_day(clean)).filter("pressure > 0 and fecha_reporte <= last_day")
    return weeks.select("departamento", "fecha_reporte", "cases_7_days", (F.col("cases_7_days") / F.col("pressure")).alias("reproduction"))
