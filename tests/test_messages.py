import json

from rows import case, raw_cases

from casewatch import schemas
from casewatch.operators import decode_cases, encode_cases, payload_text, topic_records


def test_decode_rules(spark):
    # Made-up payloads for the test, malformed ones included on purpose.
    payloads = [
        '{"id_de_caso": "a", "edad": 1, "extra": 2}',
        '{"id_de_caso": "b", "edad": "x"}',
        '{"id_de_caso": "c", "edad": "34"}',
        '{"id_de_caso": "d", "edad": 34.5}',
        '{"id_de_caso": 5}',
        '{"id_de_caso": "\\u00cdtem", "departamento_nom": "R\\u00cdO "}',
        "nope", "{}", "", None, "null", "[1, 2, 3]", '{"id_de_caso": "cut", "edad": 1',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    decoded = decode_cases(df.select("value"))
    assert decoded.columns == [f.name for f in schemas.MESSAGE_SCHEMA.fields]
    rows = decoded.collect()
    assert len(rows) == len(payloads)
    got = [(r.id_de_caso, r.edad) for r in rows]
    assert got[:5] == [("a", 1), ("b", None), ("c", None), ("d", None), ("5", None)]
    assert rows[5].id_de_caso == "Ítem" and rows[5].departamento_nom == "RÍO "
    for r in rows[6:]:
        assert all(v is None for v in r)


def test_payload_text_keeps_null_and_empty(spark):
    df = spark.createDataFrame([(None,), (bytearray(b""),), (bytearray("é".encode()),)], "value binary")
    assert [r.value for r in payload_text(df).collect()] == [None, "", "é"]


def test_encode_then_decode_round_trip(spark):
    rows = [
        case(id_de_caso="1", nom_grupo_='Grupo "A", norte', departamento_nom="BAHÍÁ HONDA "),
        case(id_de_caso="2", edad=None, sexo=None, per_etn_=None, fecha_muerte="2021-03-04T00:00:00.000"),
        case(id_de_caso="3", ciudad_municipio_nom="x" * 300, estado="línea\nnueva\t\\"),
    ]
    raw = raw_cases(spark, rows)
    encoded = encode_cases(raw)
    assert encoded.dtypes == [("value", "string")]
    for r in encoded.collect():
        obj = json.loads(r.value)
        assert list(obj) == [f.name for f in schemas.MESSAGE_SCHEMA.fields]
    back = sorted(decode_cases(encoded).collect(), key=lambda r: r.id_de_caso)
    for original, decoded in zip(rows, back):
        for f in schemas.MESSAGE_SCHEMA.fields:
            source = {"cod_etnia": "per_etn_", "grupo_etnico": "nom_grupo_"}.get(f.name, f.name)
            assert decoded[f.name] == original.get(source)


def test_published_records_are_keyless(spark):
    records = topic_records(encode_cases(raw_cases(spark, [case()])))
    assert records.dtypes == [("key", "binary"), ("value", "binary")]
    row = records.first()
    assert row.key is None and json.loads(bytes(row.value))["id_de_caso"] == "1"


def test_topic_subscription_options():
    from casewatch.sources import topic_reader_options

    assert topic_reader_options("h:9092", "casos-nuevos") == {
        "kafka.bootstrap.servers": "h:9092",
        "subscribe": "casos-nuevos",
        "startingOffsets": "latest",
    }
    assert topic_reader_options("h:9092", "t", "earliest", fail_on_data_loss=False)["failOnDataLoss"] == "false"


def test_publish_a_stream_of_cases(spark, scratch):
    import os

    from casewatch.sources import publish_case_stream, read_published
    from casewatch.streaming import await_drained

    rows = [case(id_de_caso=str(i), departamento_nom=f"D{i}") for i in range(5)]
    source = os.path.join(scratch, "cases")
    raw_cases(spark, rows).write.parquet(source)
    stream = spark.readStream.schema(schemas.RAW_CASE_SCHEMA).parquet(source)
    archive, checkpoint = os.path.join(scratch, "topic"), os.path.join(scratch, "ckpt")
    await_drained(publish_case_stream(stream, checkpoint, archive_dir=archive, available_now=True))
    await_drained(publish_case_stream(stream, checkpoint, archive_dir=archive, available_now=True))
    back = decode_cases(read_published(spark, archive)).collect()
    assert sorted(r.id_de_caso for r in back) == ["0", "1", "2", "3", "4"]
