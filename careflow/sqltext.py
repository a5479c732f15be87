"""Assembling equivalent SQL texts (DuckDB dialect) from named common table expressions.

Each query module states the SQL of what its operators compute, as an independent statement of
the same result over the raw tables registered as views under their own names.  Tests run these
statements in DuckDB and compare them with the Spark results.
"""

from __future__ import annotations

# Every common table expression by name, with the names it reads.
CTES: dict[str, tuple[str, tuple[str, ...]]] = {}


def define(name: str, body: str, needs: tuple[str, ...] = ()) -> str:
    """Register a named common table expression and return its name."""
    CTES[name] = (body, needs)
    return name


def _order(names: tuple[str, ...]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for dep in CTES[n][1]:
            visit(dep)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


def statement(select: str, *needs: str) -> str:
    """`WITH <needs and their dependencies> <select>`; a select with its own WITH list is merged."""
    order = _order(needs)
    body = select.strip()
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{CTES[n][0].strip()}\n)" for n in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
