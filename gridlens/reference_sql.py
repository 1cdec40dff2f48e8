"""Reference SQL of the queries, written for DuckDB over the stored tables.

Each query that can be stated in plain SQL has a ``<name>.sql`` file beside
the code that computes it.  A file may start with ``-- uses: a, b`` naming
other files it reads as views; ``reference_sql(name)`` returns one
statement with those views inlined as CTEs.  A used name without a file is a
table that the caller provides, such as the pivoted ``hourly_market_features``.
The tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = [
    Path(__file__).parent / "operators" / "sql",
    Path(__file__).parent / "sources" / "sql",
    Path(__file__).parent / "plans" / "sql",
]


def _path(name: str, extra_dirs: tuple[Path, ...] = ()) -> Path:
    for d in (*extra_dirs, *_SQL_DIRS):
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def _exists(name: str, extra_dirs: tuple[Path, ...] = ()) -> bool:
    return any((d / f"{name}.sql").exists() for d in (*extra_dirs, *_SQL_DIRS))


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for d in _SQL_DIRS if d.exists() for p in d.glob("*.sql"))


def _parse(name: str, extra_dirs: tuple[Path, ...] = ()) -> tuple[list[str], str]:
    text = _path(name, extra_dirs).read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses += [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        else:
            body.append(line)
    return uses, "\n".join(body).strip()


def provided_tables(name: str, extra_dirs: tuple[Path, ...] = ()) -> set[str]:
    """Names that the statement of ``name`` uses, directly or not, but that have no file."""
    found: set[str] = set()
    for dep in _parse(name, extra_dirs)[0]:
        found |= provided_tables(dep, extra_dirs) if _exists(dep, extra_dirs) else {dep}
    return found


def reference_sql(name: str, extra_dirs: tuple[Path, ...] = ()) -> str:
    """The self-contained reference statement of query ``name``.

    ``extra_dirs`` are searched first, for statements kept outside the package.
    """
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _parse(n, extra_dirs)[0]:
            if dep not in order and _exists(dep, extra_dirs):
                visit(dep)
                order.append(dep)

    visit(name)
    _, body = _parse(name, extra_dirs)
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_parse(dep, extra_dirs)[1]}\n)" for dep in order)
    if body.lstrip().upper().startswith("WITH "):
        body = body.lstrip()[5:]
        return f"WITH {ctes},\n{body}"
    return f"WITH {ctes}\n{body}"
