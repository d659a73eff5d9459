"""Reference DuckDB SQL for each job's expected output. The tests compare each job with its reference query.

Statements are stored in the `sql` directory of the package that implements the job. They favor obvious
correctness over scalability. A statement can reference another by using its name as a table name.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def prepend_dependencies(query: str) -> str:
    """Prepend the statements that the query references as CTEs, so it depends only on the source tables."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in STATEMENTS and name not in dependencies:
                statement = STATEMENTS[name].read_text(encoding="utf-8")
                collect_dependencies(statement)
                dependencies[name] = statement

    collect_dependencies(query)
    ctes = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in dependencies.items()
    )
    return f"WITH {ctes}\n{query}" if dependencies else query


def expected_sql(name: str) -> str:
    """Return the named statement as a self-contained query over the source tables."""
    return prepend_dependencies(f"SELECT * FROM {name}")
