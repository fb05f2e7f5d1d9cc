"""Reference SQL (DuckDB dialect) stating what each table query returns.

Each file is named after the query it describes and reads the case tables as views
named ``case_records`` and ``case_messages``.  Queries over the clean case table read from
``clean``, which ``shared/clean.sql`` defines once for all of them.  The test suite runs
them next to the Spark queries and compares the results.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of one query, complete with the clean case table if it needs that."""
    folder = resources.files(__name__)
    text = folder.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if re.search(r"\bFROM clean\b", text) and "clean AS (" not in text:
        text = folder.joinpath("shared/clean.sql").read_text(encoding="utf-8") + text
    return text
