"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

A query's ``<name>.sql`` is stored next to its code. Its ``-- steps:`` line lists the common table
expressions in ``steps/`` that it depends on, in order. The SQL is deliberately simple and
single-node; Spark never runs it.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_STEPS_DIR = _SQL_DIR / "steps"
_STEP_LIST_PATTERN = re.compile(r"^-- steps: (.+)$", re.MULTILINE)


def load_all() -> dict[str, str]:
    """Load the full SQL statement of every query that has one. Statements read views named after the input tables."""
    return {
        path.stem: _assemble_statement(path)
        for path in sorted(_SQL_DIR.glob("*/*.sql"))
        if path.parent != _STEPS_DIR
    }


def _assemble_statement(path: Path) -> str:
    body = path.read_text(encoding="utf-8")
    steps_match = _STEP_LIST_PATTERN.search(body)
    if steps_match is None:
        return body
    ctes = [
        (_STEPS_DIR / f"{name}.sql").read_text(encoding="utf-8").strip()
        for name in steps_match[1].split(", ")
    ]
    return "WITH\n" + ",\n".join(ctes) + f"\nSELECT * FROM (\n{body})"
