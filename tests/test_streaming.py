import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.operators import decode_cases, order_by_count
from casewatch.plans.streams import start_department_counts, start_severity_windows
from casewatch.sources import read_topic_archive
from casewatch.streaming import (
    await_drained,
    latest_updates,
    severity_window_counts,
    sliding_severity_counts,
    tumbling_severity_counts,
    with_event_time,
    with_lateness,
)

UTC = dt.timezone.utc


def records_frame(spark, payloads, start_offset=0):
    """Topic records around made-up payloads (text, or None for a null value)."""
    rows = [
        (None, None if p is None else bytearray(p.encode()), schemas.CASE_TOPIC, 0, start_offset + i,
         dt.datetime(2024, 2, 5, tzinfo=UTC), 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD_SCHEMA)


def payload(dept, estado="Leve", when="2024-02-05T08:00:00.000"):
    return json.dumps({"fecha_reporte_web": when, "departamento_nom": dept, "estado": estado})


def append_file(df, folder):
    """Append one Parquet file and give it a later modification time than the last."""
    df.coalesce(1).write.mode("append").parquet(folder)
    files = sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))
    stamp = time.time() + len(files)
    newest = max(files, key=os.path.getctime)
    os.utime(newest, (stamp, stamp))


def test_running_counts_survive_restarts(spark, scratch):
    arrivals, checkpoint, snapshot = [os.path.join(scratch, n) for n in ("in", "ckpt", "snap")]
    batches = [
        [payload("A"), payload("B"), "not json", payload("A")],
        [payload("A"), None, payload("a"), payload("A ")],
        [payload("B"), payload("A"), payload("A")],
    ]
    everything = []
    for i, batch in enumerate(batches):
        append_file(records_frame(spark, batch, 100 * i), arrivals)
        everything += batch
        query = start_department_counts(
            read_topic_archive(spark, arrivals, max_files_per_trigger=1), checkpoint,
            sink="table", path=snapshot, available_now=True,
        )
        await_drained(query)
    got = [(r.departamento_nom, r["count"]) for r in order_by_count(spark.read.parquet(snapshot), ["departamento_nom"]).collect()]
    assert got == [("A", 5), ("B", 2), (None, 2), ("A ", 1), ("a", 1)]
    expected = decode_cases(records_frame(spark, everything)).groupBy("departamento_nom").count()
    assert sorted(got, key=str) == sorted(((r.departamento_nom, r["count"]) for r in expected.collect()), key=str)


def late_data_counts(spark, scratch, mode):
    folder = os.path.join(scratch, f"late-{mode}")
    batches = [["a@12:00:30"], ["a@12:30:00"], ["a@12:31:00"], ["late@12:00:40", "edge@12:18:30", "ok@12:25:00"]]
    for batch in batches:
        rows = [(k, dt.datetime(2024, 1, 1, *map(int, t.split(":")), tzinfo=UTC)) for k, t in (x.split("@") for x in batch)]
        append_file(spark.createDataFrame(rows, "estado string, event_time timestamp"), folder)
    stream = spark.readStream.schema("estado string, event_time timestamp").option("maxFilesPerTrigger", "1").parquet(folder)
    counts = severity_window_counts(with_lateness(stream, "event_time", "10 minutes"), "event_time", "5 minutes", "1 minute")
    name = f"late_{mode}"
    query = counts.writeStream.outputMode(mode).format("memory").queryName(name).start()
    query.processAllAvailable()
    dropped = sum(p["stateOperators"][0].get("numRowsDroppedByWatermark", 0) for p in query.recentProgress if p["stateOperators"])
    query.stop()
    emitted = spark.sql(f"SELECT estado, count(*) AS n FROM {name} GROUP BY estado").collect()
    return {r.estado: r.n for r in emitted}, dropped


def test_late_rows_in_update_output(spark, scratch):
    rows, dropped = late_data_counts(spark, scratch, "update")
    assert rows == {"a": 15, "edge": 3, "ok": 5}
    assert dropped == 7


def test_late_rows_in_complete_output(spark, scratch):
    rows, dropped = late_data_counts(spark, scratch, "complete")
    assert rows == {"a": 11, "late": 5, "edge": 5, "ok": 5}
    assert dropped == 0


def test_window_counts_on_a_static_table(spark):
    payloads = [payload("A", e, f"2024-02-05T08:0{m}:30.000") for m, e in enumerate(["Leve", "Grave", "Leve", None])]
    payloads += ["junk", payload("A", "Leve", "2024-02-05 08:00:00")]
    events = with_event_time(decode_cases(records_frame(spark, payloads)))
    sliding = sliding_severity_counts(events)
    assert sliding.agg(F.sum("count")).first()[0] == 5 * 4
    tumbling = tumbling_severity_counts(events).collect()
    assert sum(r["count"] for r in tumbling) == 4
    assert all((r.window_end - r.window_start) == dt.timedelta(minutes=5) for r in tumbling)
    assert {r.window_start.minute % 5 for r in tumbling} == {0}


def test_severity_job_emits_sorted_updates(spark, scratch):
    arrivals, checkpoint, updates = [os.path.join(scratch, n) for n in ("in", "ckpt", "out")]
    append_file(records_frame(spark, [payload("A", e, f"2024-02-05T08:0{m}:00.000") for m, e in enumerate(["Leve", "Grave"])]), arrivals)
    await_drained(start_severity_windows(read_topic_archive(spark, arrivals), checkpoint, sink="table", path=updates, available_now=True))
    append_file(records_frame(spark, [payload("A", "Leve", "2024-02-05T08:03:00.000")], 10), arrivals)
    await_drained(start_severity_windows(read_topic_archive(spark, arrivals), checkpoint, sink="table", path=updates, available_now=True))
    latest = latest_updates(spark, updates, ["window_start", "estado"])
    assert latest.agg(F.sum("count")).first()[0] == 15
    assert spark.read.parquet(updates).select("batch_id").distinct().count() == 2


def test_console_sinks_run(spark, scratch):
    arrivals = os.path.join(scratch, "in")
    append_file(records_frame(spark, [payload("A"), payload("B", "Grave")]), arrivals)
    await_drained(start_department_counts(read_topic_archive(spark, arrivals), os.path.join(scratch, "c1"),
                                          available_now=True))
    await_drained(start_severity_windows(read_topic_archive(spark, arrivals), os.path.join(scratch, "c2"),
                                         available_now=True))


def test_failed_micro_batch_is_rewritten_once(spark, scratch):
    from casewatch.streaming import running_dept_counts, write_updates

    arrivals, checkpoint, updates = [os.path.join(scratch, n) for n in ("in", "ckpt", "out")]
    append_file(records_frame(spark, [payload("A"), payload("B"), payload("A")]), arrivals)
    failures = {"left": 1}

    def fail_once(batch):
        if failures["left"]:
            failures["left"] -= 1
            raise RuntimeError("simulated sink failure")
        return batch

    counts = running_dept_counts(decode_cases(read_topic_archive(spark, arrivals)))
    query = write_updates(counts, checkpoint, sink="table", path=updates, order=fail_once, available_now=True)
    with pytest.raises(Exception, match="simulated sink failure"):
        query.awaitTermination()
    counts = running_dept_counts(decode_cases(read_topic_archive(spark, arrivals)))
    await_drained(write_updates(counts, checkpoint, sink="table", path=updates, order=fail_once, available_now=True))
    emitted = spark.read.parquet(updates)
    assert sorted((r.departamento_nom, r["count"], r.batch_id) for r in emitted.collect()) == [("A", 2, 0), ("B", 1, 0)]


def test_counts_do_not_depend_on_how_arrivals_are_split(spark, tmp_path_factory):
    from collections import Counter

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    names = st.sampled_from(["A", "a", "A ", "Bogotá", "Bogotá", None, "not json"])

    @settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(names, min_size=1, max_size=40), st.lists(st.integers(1, 15), min_size=1, max_size=3))
    def check(values, cuts):
        base = str(tmp_path_factory.mktemp("split"))
        arrivals, checkpoint, snapshot = [os.path.join(base, n) for n in ("in", "ckpt", "snap")]
        pieces, start = [], 0
        for cut in cuts:
            pieces.append(values[start:start + cut])
            start += cut
        pieces.append(values[start:])
        offset = 0
        for piece in (p for p in pieces if p):
            raw = [v if v == "not json" else json.dumps({"departamento_nom": v}) for v in piece]
            append_file(records_frame(spark, raw, offset), arrivals)
            offset += len(piece)
            await_drained(start_department_counts(read_topic_archive(spark, arrivals), checkpoint, sink="table",
                                                  path=snapshot, available_now=True))
        got = {r.departamento_nom: r["count"] for r in spark.read.parquet(snapshot).collect()}
        expected = Counter(None if v == "not json" else v for v in values)
        assert got == dict(expected)

    check()


def test_each_emitted_window_batch_is_sorted(spark, scratch):
    import glob

    import pyarrow.parquet as pq

    arrivals, checkpoint, updates = [os.path.join(scratch, n) for n in ("in", "ckpt", "out")]
    estados = ["Leve", None, "Grave", "Moderado", None, "Leve"]
    payloads = [payload("A", e, f"2024-02-05T08:{m:02d}:10.000") for m, e in enumerate(estados)]
    append_file(records_frame(spark, payloads), arrivals)
    await_drained(start_severity_windows(read_topic_archive(spark, arrivals), checkpoint, sink="table", path=updates,
                                         available_now=True))
    emitted = 0
    for batch in sorted(glob.glob(os.path.join(updates, "batch_id=*"))):
        rows = []
        for part in sorted(glob.glob(os.path.join(batch, "part-*.parquet"))):
            table = pq.read_table(part)
            rows += list(zip(table.column("window_start").to_pylist(), table.column("estado").to_pylist()))
        keys = [(start, estado is not None, estado or "") for start, estado in rows]
        assert keys == sorted(keys)
        emitted += len(rows)
    assert emitted > 0


def test_update_output_emits_only_changed_departments(spark, scratch):
    from casewatch.streaming import running_dept_counts, write_updates

    arrivals, checkpoint, updates = [os.path.join(scratch, n) for n in ("in", "ckpt", "out")]
    append_file(records_frame(spark, [payload("A"), payload("B"), payload("C")]), arrivals)
    append_file(records_frame(spark, [payload("B"), payload("B")], 10), arrivals)
    counts = running_dept_counts(decode_cases(read_topic_archive(spark, arrivals, max_files_per_trigger=1)))
    await_drained(write_updates(counts, checkpoint, sink="table", path=updates, available_now=True))
    emitted = sorted((r.batch_id, r.departamento_nom, r["count"]) for r in spark.read.parquet(updates).collect())
    assert emitted == [(0, "A", 1), (0, "B", 1), (0, "C", 1), (1, "B", 3)]
    latest = {r.departamento_nom: r["count"] for r in latest_updates(spark, updates, ["departamento_nom"]).collect()}
    assert latest == {"A": 1, "B": 3, "C": 1}
