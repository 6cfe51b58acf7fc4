"""Plain-SQL statements of what the retail jobs compute, for checking them.

Each `sql/<query>.sql` file holds one statement named for the job it checks;
its first line lists the shared common table expressions it uses
(`-- uses: a, b`), which live in `sql/<a>.sql`.  The statements run on DuckDB
over views named after the raw tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _uses(text: str) -> list[str]:
    first = text.splitlines()[0] if text else ""
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def reference_sql(name: str) -> str:
    """The complete statement for one job."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses = _uses(text)
    if not uses:
        return text
    ctes = [(SQL_DIR / f"{u}.sql").read_text().strip().rstrip(",") for u in uses]
    return "WITH\n" + ",\n".join(ctes) + "\n" + text


def is_partial(name: str) -> bool:
    """A statement marked `-- partial:` states only some of the job's
    columns; the others are checked by other tests."""
    return any(line.startswith("-- partial:") for line in (SQL_DIR / f"{name}.sql").read_text().splitlines()[:3])


def reference_names(complete_only: bool = False) -> list[str]:
    """Jobs that have a statement (files that are not shared expressions)."""
    shared = set()
    files = sorted(SQL_DIR.glob("*.sql"))
    for f in files:
        shared.update(_uses(f.read_text()))
    names = [f.stem for f in files if f.stem not in shared]
    return [n for n in names if not (complete_only and is_partial(n))]
