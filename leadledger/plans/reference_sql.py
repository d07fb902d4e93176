"""Reference SQL (DuckDB dialect) that states what each query returns.

The ``.sql`` files of the package (each beside the code of its query) are
plain queries over the raw export tables (``crm_calls``, ``crm_contacts``, ``crm_deals``, ``ad_spend``). A
first line ``-- uses: a, b`` names other files whose results the query reads
as relations; :func:`reference_sql` inlines them as common table
expressions, so the returned text is one self-contained statement. The test
suite runs it in DuckDB and compares with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parents[1]


def _files() -> dict[str, Path]:
    return {p.stem: p for p in _PACKAGE.rglob("*.sql")}


def _text(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _ordered_dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _ordered_dependencies(dep, seen)
            seen.append(dep)
    return seen


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """One DuckDB statement computing ``name`` from the raw tables."""
    deps = _ordered_dependencies(name, [])
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{_text(name)}\n)\nSELECT * FROM __result"
