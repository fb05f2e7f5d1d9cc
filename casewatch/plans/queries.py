"""Ready-made queries over a folder of case tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``case_records.parquet`` (the raw case extract as a table) and ``case_messages.parquet``
(an archive of case topic records), and returns a DataFrame.  Batch queries are lazy.
Streaming queries replay the archive as a stream, run it until every record is
processed, and return what their sink holds at the end, read back from the session's
shared checkpoint folder.  Outputs that a query writes (Parquet, CSV, published records)
also go to a new folder there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.functions import (
    age_in_years,
    normalize_contagion,
    normalize_location,
    normalize_outcome,
    normalize_severity,
    normalize_sex,
    parse_case_date,
)
from casewatch.operators import cleaning, messages, outbreaks, places, reports, risks, summaries, surveillance
from casewatch.plans import live_reports, streams
from casewatch.sources import case_files, topic
from casewatch.streaming import alerts, counts, late, sinks
from casewatch.workspace import run_dir

CASE_RECORDS = "case_records"
CASE_MESSAGES = "case_messages"


def case_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw case extract stored as Parquet, in the declared layout."""
    return case_files.read_case_table(spark, f"{tables_dir}/{CASE_RECORDS}.parquet")


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived case topic records as a static table."""
    return spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(f"{tables_dir}/{CASE_MESSAGES}.parquet")


def topic_stream(
    spark: SparkSession, tables_dir: str, topic_name: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The archived case topic records replayed as a stream, whether one file or a folder.

    ``max_files_per_trigger`` bounds a micro-batch, so that a failure repeats only that much.
    """
    archive = f"{tables_dir}/{{{CASE_MESSAGES}.parquet}}"  # a pattern, which may also match one file
    return topic.read_topic_archive(spark, archive, topic=topic_name, max_files_per_trigger=max_files_per_trigger)


def clean_case_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_cases(case_records(spark, tables_dir))


# Cleaning steps -------------------------------------------------------------------


def rename_case_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 23 raw columns under their clean names; values untouched."""
    return cleaning.rename_case_columns(case_records(spark, tables_dir))


def parse_case_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and the six dates read from their date-time text."""
    raw = case_records(spark, tables_dir)
    return raw.select(
        "id_de_caso",
        parse_case_date("fecha_reporte_web").alias("fecha_reporte"),
        parse_case_date("fecha_de_notificaci_n").alias("fecha_notificacion"),
        *[parse_case_date(c).alias(c) for c in schemas.CASE_DATE_COLUMNS[2:]],
    )


def normalize_sex_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and sexo mapped to F, M or Desconocido."""
    return case_records(spark, tables_dir).select("id_de_caso", normalize_sex("sexo").alias("sexo"))


def normalize_severity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and estado mapped to Leve, Moderado, Grave, Fallecido or N/A."""
    return case_records(spark, tables_dir).select("id_de_caso", normalize_severity("estado").alias("estado"))


def normalize_outcome_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and recuperado mapped to Activo, Fallecido, Recuperado or N/A."""
    return case_records(spark, tables_dir).select("id_de_caso", normalize_outcome("recuperado").alias("recuperado"))


def normalize_contagion_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and tipo_contagio mapped to Relacionado, Importado, En Estudio or Desconocido."""
    return case_records(spark, tables_dir).select(
        "id_de_caso", normalize_contagion("fuente_tipo_contagio").alias("tipo_contagio")
    )


def normalize_location_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and ubicacion mapped to Casa, Hospital, UCI, Fallecido or N/A."""
    return case_records(spark, tables_dir).select("id_de_caso", normalize_location("ubicacion").alias("ubicacion"))


def with_age_in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id and age in years."""
    return case_records(spark, tables_dir).select(
        "id_de_caso", age_in_years("edad", "unidad_medida").alias("edad_anios")
    )


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows the cleaning keeps, all 23 columns unchanged."""
    return cleaning.keep_complete_raw_cases(case_records(spark, tables_dir))


def with_report_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case id, report date, and its year and month."""
    raw = case_records(spark, tables_dir)
    dated = raw.select("id_de_caso", parse_case_date("fecha_reporte_web").alias("fecha_reporte"))
    return cleaning.with_report_month(dated)


def clean_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean case table (22 columns)."""
    return clean_case_table(spark, tables_dir)


def preview_clean_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five rows of the clean case table."""
    return reports.preview(clean_case_table(spark, tables_dir), 5)


# Reports ----------------------------------------------------------------------------


def total_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw extract."""
    return reports.total_cases(case_records(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, dropped and kept by the cleaning."""
    return reports.cleaning_audit(case_records(spark, tables_dir))


def cases_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 departments with most clean cases."""
    return reports.cases_by_dept(clean_case_table(spark, tables_dir))


def cases_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_sex(clean_case_table(spark, tables_dir))


def cases_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_status(clean_case_table(spark, tables_dir))


def cases_by_contagion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_contagion(clean_case_table(spark, tables_dir))


def cases_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_severity(clean_case_table(spark, tables_dir))


def cases_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_location(clean_case_table(spark, tables_dir))


def cases_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cases_by_month(clean_case_table(spark, tables_dir))


def mean_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mean_age(clean_case_table(spark, tables_dir))


def case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stacked report suite of the clean case table."""
    return reports.case_reports(clean_case_table(spark, tables_dir))


# Stored outputs ---------------------------------------------------------------------


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the department report as CSV in a new folder and read it back."""
    path = f"{run_dir(spark, 'cases-by-dept-csv')}/cases_by_dept.csv"
    case_files.write_report_csv(reports.cases_by_dept(clean_case_table(spark, tables_dir)), path)
    return case_files.read_report_csv(spark, path, "departamento string, count bigint")


def write_cases_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean table as Parquet in a new folder and read it back."""
    path = f"{run_dir(spark, 'clean-cases')}/cleaned_cases.parquet"
    case_files.write_cases_parquet(clean_case_table(spark, tables_dir), path)
    return spark.read.parquet(path)


def publish_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every case row to a topic archive and read the records back."""
    archive = f"{run_dir(spark, 'published-cases')}/topic"
    topic.publish_cases(case_records(spark, tables_dir), schemas.CASE_TOPIC, archive_dir=archive)
    return topic.read_published(spark, archive, schemas.CASE_TOPIC)


# Messages as tables -----------------------------------------------------------------


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.payload_text(topic_records(spark, tables_dir))


def decode_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.decode_cases(topic_records(spark, tables_dir))


def encode_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.encode_cases(case_records(spark, tables_dir))


def clean_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_case_messages(messages.decode_cases(topic_records(spark, tables_dir)))


def message_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report suite over cleaned case messages."""
    return reports.case_reports(cleaning.clean_case_messages(messages.decode_cases(topic_records(spark, tables_dir))))


def dept_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean cases per department and month, which shows where a wave began."""
    return reports.dept_month_trend(clean_case_table(spark, tables_dir))


def age_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean cases per ten-year age band."""
    return reports.age_band_counts(clean_case_table(spark, tables_dir))


def fatality_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which share of the clean cases died, per age band and sex."""
    return surveillance.fatality_by_age_sex(clean_case_table(spark, tables_dir))


def daily_case_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The epidemic curve: cases per day, seven-day mean and running total."""
    return surveillance.daily_case_curve(clean_case_table(spark, tables_dir))


def onset_to_report_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days pass between first symptoms and report, per report month."""
    return surveillance.onset_to_report_delay(clean_case_table(spark, tables_dir))


def repeated_case_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case ids that several rows of the extract share."""
    return surveillance.repeated_case_ids(case_records(spark, tables_dir))


def case_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unreadable values in each column of the extract."""
    return surveillance.case_quality_report(case_records(spark, tables_dir))


def full_case_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean cases of the extract and of the topic in one table."""
    return surveillance.full_case_history(clean_case_table(spark, tables_dir), clean_case_messages(spark, tables_dir))


def active_cases_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people are ill on each day in each department."""
    return outbreaks.active_cases_by_day(clean_case_table(spark, tables_dir))


def delay_adjusted_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of the cases not reported yet, as of the end of each month."""
    return outbreaks.delay_adjusted_curve(clean_case_table(spark, tables_dir))


def match_place_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of department and municipality names with its usual form."""
    return places.match_place_names(clean_case_table(spark, tables_dir))


def recovery_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares still ill and dead by days since the first symptoms, per age band."""
    return outbreaks.recovery_curve(clean_case_table(spark, tables_dir))


def unusual_case_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a department reports clearly more cases than before."""
    return outbreaks.unusual_case_days(clean_case_table(spark, tables_dir))


def reproduction_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many people each case infects, per department and day."""
    return outbreaks.reproduction_number(clean_case_table(spark, tables_dir))


def period_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct case ids and age percentiles per month, year and overall, from stored summaries."""
    days = f"{run_dir(spark, 'period-summaries')}/days"
    summaries.day_summaries(clean_case_table(spark, tables_dir)).write.parquet(days)
    return summaries.period_summaries(spark.read.parquet(days))


def death_risk_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How age, sex, source of contagion and ethnic group each change the odds of dying."""
    return risks.death_risk_factors(clean_case_table(spark, tables_dir))


# Streams ----------------------------------------------------------------------------


def read_case_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived record of the case topic, streamed through unchanged."""
    run = run_dir(spark, "case-topic")
    records = topic_stream(spark, tables_dir, schemas.CASE_TOPIC)
    sinks.await_drained(sinks.write_appends(records, f"{run}/checkpoint", f"{run}/records", available_now=True))
    return spark.read.schema(schemas.TOPIC_RECORD_SCHEMA).parquet(f"{run}/records")


def with_processing_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages stamped with the time of their micro-batch."""
    run = run_dir(spark, "processing-time")
    stamped = counts.with_processing_time(messages.decode_cases(topic_stream(spark, tables_dir)))
    sinks.await_drained(sinks.write_appends(stamped, f"{run}/checkpoint", f"{run}/rows", available_now=True))
    return spark.read.parquet(f"{run}/rows")


def _final_snapshot(spark: SparkSession, result: DataFrame, name: str) -> DataFrame:
    run = run_dir(spark, name)
    query = sinks.write_snapshots(
        result, f"{run}/checkpoint", sink="table", path=f"{run}/snapshot", available_now=True
    )
    sinks.await_drained(query)
    return spark.read.parquet(f"{run}/snapshot")


def running_dept_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per raw department name after the whole archive is replayed."""
    result = counts.running_dept_counts(messages.decode_cases(topic_stream(spark, tables_dir)))
    return _final_snapshot(spark, result, "running-dept-counts")


def dept_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department leaderboard after the whole archive is replayed, sorted."""
    result = counts.dept_leaderboard(messages.decode_cases(topic_stream(spark, tables_dir)))
    return reports.order_by_count(_final_snapshot(spark, result, "dept-leaderboard"), ["departamento_nom"])


def streaming_dept_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The department count job's last complete snapshot, sorted."""
    run = run_dir(spark, "department-count-job")
    query = streams.start_department_counts(
        topic_stream(spark, tables_dir),
        f"{run}/checkpoint",
        sink="table",
        path=f"{run}/snapshot",
        available_now=True,
        query_name=None,
    )
    sinks.await_drained(query)
    return reports.order_by_count(spark.read.parquet(f"{run}/snapshot"), ["departamento_nom"])


def write_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running department counts emitted in update output, reduced to the last row per
    department."""
    run = run_dir(spark, "dept-updates")
    result = counts.running_dept_counts(messages.decode_cases(topic_stream(spark, tables_dir)))
    query = sinks.write_updates(result, f"{run}/checkpoint", sink="table", path=f"{run}/updates", available_now=True)
    sinks.await_drained(query)
    return sinks.latest_updates(spark, f"{run}/updates", ["departamento_nom"])


def _window_updates(spark: SparkSession, result: DataFrame, name: str, ordered: bool) -> DataFrame:
    run = run_dir(spark, name)
    query = sinks.write_updates(
        result,
        f"{run}/checkpoint",
        sink="table",
        path=f"{run}/updates",
        order=counts.order_window_updates if ordered else None,
        available_now=True,
    )
    sinks.await_drained(query)
    latest = sinks.latest_updates(spark, f"{run}/updates", ["window_start", "estado"])
    return latest.select("window_start", "window_end", "estado", "count")


WINDOW_FIELDS = ("fecha_reporte_web", "estado")


def sliding_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw severity, 5-minute event-time windows sliding every minute; none late."""
    events = counts.with_event_time(messages.decode_cases(topic_stream(spark, tables_dir), WINDOW_FIELDS))
    return _window_updates(spark, counts.sliding_severity_counts(events), "sliding-severity", False)


def tumbling_severity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw severity, back-to-back 5-minute event-time windows."""
    events = counts.with_event_time(messages.decode_cases(topic_stream(spark, tables_dir), WINDOW_FIELDS))
    return _window_updates(spark, counts.tumbling_severity_counts(events), "tumbling-severity", False)


def order_window_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding severity counts emitted in update output, each micro-batch sorted."""
    events = counts.with_event_time(messages.decode_cases(topic_stream(spark, tables_dir), WINDOW_FIELDS))
    latest = _window_updates(spark, counts.sliding_severity_counts(events), "ordered-severity", True)
    return latest.orderBy(F.col("window_start").asc(), F.col("estado").asc_nulls_first())


def streaming_dept_severity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per raw department and severity in 5-minute event-time windows."""
    fields = ("fecha_reporte_web", "departamento_nom", "estado")
    events = counts.with_lateness(counts.with_event_time(messages.decode_cases(topic_stream(spark, tables_dir), fields)))
    run = run_dir(spark, "dept-severity")
    result = counts.dept_severity_counts(events)
    sinks.await_drained(sinks.write_updates(result, f"{run}/checkpoint", sink="table", path=f"{run}/updates", available_now=True))
    latest = sinks.latest_updates(spark, f"{run}/updates", ["window_start", "departamento_nom", "estado"])
    return latest.select("window_start", "window_end", "departamento_nom", "estado", "count")


def unique_case_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw department, all messages and those that are not redeliveries.

    One stream passes on the first record of each payload; a second one counts them.
    """
    run = run_dir(spark, "unique-messages")
    first = counts.without_redeliveries(topic_stream(spark, tables_dir))
    sinks.await_drained(sinks.write_appends(first, f"{run}/checkpoint", f"{run}/records", available_now=True))
    unique = counts.running_dept_counts(messages.decode_cases(topic.read_topic_archive(spark, f"{run}/records")))
    unique = _final_snapshot(spark, unique, "unique-dept-counts").select(
        F.col("departamento_nom").alias("name"), F.col("count").alias("unique_count")
    )
    every = running_dept_counts(spark, tables_dir)
    joined = every.join(unique, every["departamento_nom"].eqNullSafe(unique["name"]), "left")
    return joined.select("departamento_nom", "count", F.coalesce("unique_count", F.lit(0)).alias("unique_count"))


def processing_time_severity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per raw severity in 5-minute windows of the time they are processed."""
    run = run_dir(spark, "processing-windows")
    sinks.await_drained(
        streams.start_severity_windows(
            topic_stream(spark, tables_dir), f"{run}/checkpoint", sink="table", path=f"{run}/updates",
            time_col="processing_timestamp", available_now=True, query_name=None,
        )
    )
    latest = sinks.latest_updates(spark, f"{run}/updates", ["window_start", "estado"])
    return latest.select("window_start", "window_end", "estado", "count")


def relay_clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the relay publishes: clean cases to one topic, unusable records to another."""
    run = run_dir(spark, "relay")
    relayed = streams.relayed_messages(topic_stream(spark, tables_dir))
    sinks.await_drained(topic.publish_record_stream(relayed, f"{run}/checkpoint", archive_dir=f"{run}/topics", available_now=True))
    published = spark.read.schema(relayed.schema).parquet(f"{run}/topics")
    return published.select((F.col("topic") == schemas.REJECTED_TOPIC).alias("rejected"), "value")


def late_case_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages that windowed counts with a 10-minute watermark leave out."""
    run = run_dir(spark, "late-messages")
    sinks.await_drained(late.start_late_messages(topic_stream(spark, tables_dir), f"{run}/checkpoint", f"{run}/split", available_now=True))
    return late.late_messages(spark, f"{run}/split")


def outbreak_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of cases in a municipality without a gap of more than a day."""
    fields = ("fecha_reporte_web", "departamento_nom", "ciudad_municipio_nom")
    events = counts.with_event_time(messages.decode_cases(topic_stream(spark, tables_dir), fields))
    return _final_snapshot(spark, counts.outbreak_sessions(events), "outbreak-sessions")


def department_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a department's messages clearly exceed its usual number."""
    run = run_dir(spark, "department-alerts")
    found = alerts.department_alerts(topic_stream(spark, tables_dir))
    sinks.await_drained(sinks.write_appends(found, f"{run}/checkpoint", f"{run}/alerts", available_now=True))
    return spark.read.schema(found.schema).parquet(f"{run}/alerts")


def live_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report suite of the historical cases, kept current from the case topic."""
    run = run_dir(spark, "live-reports")
    job = live_reports.start_live_reports(
        clean_case_table(spark, tables_dir),
        topic_stream(spark, tables_dir),
        f"{run}/checkpoint",
        f"{run}/reports",
        available_now=True,
    )
    sinks.await_drained(job)
    return live_reports.live_reports(spark, f"{run}/reports")
