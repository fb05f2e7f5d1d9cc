"""Generated date-time texts, parsed by Spark and by a plain Python reading of the rule."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewatch.functions import parse_case_date

RULE = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.\d", re.ASCII)


def expected(text):
    if text is None:
        return None
    m = RULE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = map(int, m.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def number(width_choices, low, high):
    return st.tuples(st.integers(low, high), st.sampled_from(width_choices)).map(lambda t: str(t[0]).zfill(t[1]))


date_time = st.builds(
    lambda y, mo, d, h, mi, s, sep, frac, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{tail}",
    number([4], 1900, 2100), number([1, 2, 3], 0, 14), number([1, 2], 0, 32),
    number([1, 2], 0, 25), number([1, 2], 0, 61), number([1, 2], 0, 61),
    st.sampled_from(["T", "T", "T", " ", "t"]),
    st.sampled_from([".000", ".5", ".", "", ".x"]),
    st.sampled_from(["", "", "Z", "+05:00", " junk"]),
)
texts = st.lists(st.one_of(date_time, st.text(max_size=12), st.none()), min_size=50, max_size=300)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_parse_case_date_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", parse_case_date("s").alias("d")).collect()}
    assert got == {i: expected(v) for i, v in enumerate(values)}
