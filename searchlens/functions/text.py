"""Search text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_query(query: Column) -> Column:
    """Collapse runs of space, tab, CR and LF to one space, trim, lower-case.

    Empty results become NULL so that callers can drop them with one test.
    Accents and full-width letters are kept as they are.
    """
    q = F.lower(F.trim(F.regexp_replace(query, r"[ \t\r\n]+", " ")))
    return F.when(q != "", q)
