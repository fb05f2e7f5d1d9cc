"""Generated payloads and CSV files, read by Spark and by a plain Python model."""

import csv
import json
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewatch import schemas
from casewatch.operators import decode_cases
from casewatch.sources import read_cases_csv

MESSAGE_FIELDS = [(f.name, f.dataType.typeName()) for f in schemas.MESSAGE_SCHEMA.fields]
RAW_FIELDS = [(f.name, f.dataType.typeName()) for f in schemas.RAW_CASE_SCHEMA.fields]
INT32 = (-(2**31), 2**31 - 1)

# Text without control characters or the surrogates JSON cannot carry.
text = st.text(alphabet=st.characters(blacklist_categories=("Cc", "Cs")), max_size=20)
json_value = st.one_of(st.none(), text, st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False))


def expected_field(kind, value):
    """Integers must be JSON integers in range; text fields take strings, and numbers as
    their JSON text."""
    if kind == "integer":
        ok = isinstance(value, int) and not isinstance(value, bool) and INT32[0] <= value <= INT32[1]
        return value if ok else None
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    return value if isinstance(value, str) else None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dictionaries(st.sampled_from([n for n, _ in MESSAGE_FIELDS] + ["other"]), json_value), min_size=20, max_size=80))
def test_decoding_follows_the_message_rules(spark, objects):
    objects = [{k: v for k, v in o.items() if v is None or isinstance(v, (str, int))} for o in objects]
    payloads = [json.dumps(o, ensure_ascii=bool(i % 2)) for i, o in enumerate(objects)]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, value string")
    got = [tuple(r) for r in decode_cases(df.orderBy("i").select("value")).collect()]
    expected = [tuple(expected_field(kind, o.get(name)) for name, kind in MESSAGE_FIELDS) for o in objects]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


# CSV text fields: no line breaks (the extract does not keep records across lines), and
# never empty, which would read as null.
csv_text = st.text(alphabet=st.characters(blacklist_categories=("Cc", "Cs"), blacklist_characters="\r\n"), min_size=1, max_size=15)
csv_row = st.tuples(*[
    st.one_of(st.none(), st.integers(*INT32)) if kind == "integer" else st.one_of(st.none(), csv_text)
    for _, kind in RAW_FIELDS
])


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(csv_row, min_size=1, max_size=60), st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_csv_files_read_back_by_position(spark, tmp_path_factory, rows, ending, quote_all):
    folder = str(tmp_path_factory.mktemp("csv")) + f"/{uuid.uuid4().hex}"
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as fh:
        writer = csv.writer(fh, lineterminator=ending, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL)
        writer.writerow([f"header_{i}" for i in range(23)])
        for row in rows:
            writer.writerow(["" if v is None else v for v in row])
    got = sorted(repr(tuple(r)) for r in read_cases_csv(spark, folder).collect())
    assert got == sorted(repr(tuple(row)) for row in rows)
