"""Reference statements in DuckDB SQL that state what the catalogue jobs return.

Each ``sql/<name>.sql`` file holds one SELECT over the raw tables ``tracks``,
``artists`` and ``province_codes``. A first comment line says what it
computes; a ``-- uses:`` line names the shared views (other files in the same
folder) it reads, which are put in front as common table expressions. They
are used by the tests to check the Spark jobs on real tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Files that define shared views rather than a job's result.
SHARED_VIEWS = (
    "raw_tracks",
    "raw_artists",
    "cast_tracks",
    "cast_artists",
    "cleaned_tracks",
    "cast_track_cells",
    "cast_artist_cells",
)


def _parts(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _parts(name)[0]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def _as_subquery(body: str) -> str:
    """A body that extends the common table expressions, made standalone with its own WITH."""
    return "WITH " + body[1:].lstrip() if body.startswith(",") else body


def statement(name: str) -> str:
    """The complete DuckDB statement for the job ``name``, shared views included."""
    views: list[str] = []
    _order(name, views)
    _, body = _parts(name)
    if not views:
        return body
    ctes = ",\n".join(f"{v} AS (\n{_as_subquery(_parts(v)[1])}\n)" for v in views)
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


def reference_statements() -> dict[str, str]:
    """Every job that has a reference statement, by job name."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED_VIEWS)
    return {n: statement(n) for n in names}
