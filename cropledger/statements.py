"""Load the reference ``.sql`` statements stored alongside the jobs.

Each file defines the expected output of the job of the same name in DuckDB SQL, without regard to scale.
The tests compare every job with its statement. A statement can reference others by file name, which adds
them as CTEs. A ``{{name}}`` placeholder instead inlines the other statement as a subquery, so that it reads
any input table the enclosing statement has redefined.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    """Return all statement names, including helpers used only by other statements or the tests."""
    return sorted(_texts())


def build_statement(name: str) -> str:
    """Build a self-contained query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: f"({build_statement(match[1])})",
        f"WITH {ctes}\nSELECT * FROM {name}",
    )


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        table
        for table in _TABLE_REFERENCE_PATTERN.findall(_texts()[name])
        if table in _texts()
    ]
    return list(
        dict.fromkeys(
            [
                *(dep for table in direct_deps for dep in _resolve_dependencies(table)),
                name,
            ]
        )
    )


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
