"""Reference SQL statements of the deterministic jobs.

Each `<job>.sql` file beside the operators, plans and streaming modules states
what a job returns as one SQL statement over the snapshot tables registered
as views under their own names (it runs unchanged in DuckDB). Tests compare
each Spark job with its statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = ("operators", "plans", "streaming")


def available() -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in _FOLDERS:
        for path in sorted((_HERE / folder / "sql").glob("*.sql")):
            found[path.stem] = path
    return found


def reference_sql(name: str) -> str:
    path = available().get(name)
    if path is None:
        raise KeyError(f"no reference SQL for {name!r}")
    return path.read_text()
