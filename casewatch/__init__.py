"""casewatch: Spark jobs that clean, report and stream public-health case records.

Batch: read the case extract (CSV), clean it, store it as Parquet and report cases by
department, sex, outcome, contagion type and month.  Streaming: decode case messages
from a topic and keep running and windowed counts with Structured Streaming.
"""

__version__ = "0.1.0"
