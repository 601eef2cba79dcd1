"""Reference SQL for checking the batch queries against an independent engine.

Each ``sql/<query>.sql`` file states a query's result in plain SQL over views
named after the input tables (``trip_archive``, ``zone_lookup``, ...). A
first line ``-- include: a b`` prefixes the shared definitions of ``sql/a.sql``
and ``sql/b.sql``, in order, as one WITH clause: ``archive_source`` or
``message_source`` or ``ingest_source`` define the ``trips`` relation, and ``trip_stages`` the
complete rows, times, flag, borough keys and labels over it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_SHARED = {"archive_source", "ingest_source", "message_source", "trip_stages"}


def reference_sql(name: str) -> str:
    """The reference SQL of one query, with shared definitions expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- include:"):
        parts = [(SQL_DIR / f"{inc}.sql").read_text() for inc in first.split(":", 1)[1].split()]
        shared = "\n".join(parts).rstrip().rstrip(",")
        return "WITH " + shared + "\n" + rest
    return text


def reference_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in _SHARED}
