"""DuckDB statements that state what some batch jobs return, as an independent check.

Each ``<query>.sql`` file beside this module is the body of one query; it reads
the CTEs of ``decoded_events.sql`` (decoded envelopes, typed events, distinct
searches and results, attributed results), which are put in front of it. A body
starting with a comma adds CTEs of its own before its final SELECT. The tables
are expected as DuckDB views named like the landed tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "decoded_events.sql"


def _compose(body: str) -> str:
    prelude = (_HERE / PRELUDE).read_text()
    lines = [ln for ln in prelude.splitlines() if not ln.startswith("--")]
    prelude = "\n".join(lines).rstrip()
    body = body.strip()
    if body.startswith(","):
        return f"{prelude}\n{body}\n"
    return f"{prelude}\n{body}\n"


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.name == PRELUDE:
            continue
        out[path.stem] = _compose(path.read_text())
    return out
