"""Column functions that read the date-time text of case records.

Report and event dates arrive as text such as ``2021-03-04T00:00:00.000``.  About one
value in fifteen takes another shape (a space for ``T``, day/month/year order, bare
dates, placeholders), and those must become null rather than fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch.functions._columns import ColumnOrName, as_column

# A case date-time: four-digit year, then month, day, hour, minute and second of one or
# two digits each, then a dot and at least one fraction digit.  Text after that digit
# (a trailing ``Z``, more digits) is ignored.
CASE_DATETIME = r"^(\d{4}-\d{1,2}-\d{1,2})T(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d"

# The exact event-time form of a case message, read as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$"


def parse_case_date(col: ColumnOrName) -> Column:
    """The calendar day of a case date-time, or null when the text is not one.

    A regular expression checks the time of day, so hour 24 or minute 60 give null, and cuts
    out the day, which alone is parsed; impossible days (``2021-02-30``) give null.  The
    result is the same under every ``spark.sql.legacy.timeParserPolicy``, with ANSI mode on
    or off, and in every time zone.
    """
    return F.regexp_extract(as_column(col), CASE_DATETIME, 1).try_cast("date")


def parse_event_time(col: ColumnOrName) -> Column:
    """A message's ``yyyy-MM-ddTHH:mm:ss.SSS`` text read as a UTC timestamp.

    The text carries no zone, so ``Z`` is appended before parsing; the result is the same
    instant whatever the session time zone.  Any other form gives null.
    """
    text = as_column(col)
    # The shape check keeps the rule strict under the lenient legacy parser policy too.
    return F.when(
        text.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(EVENT_TIME_PATTERN)),
    )
