"""Each job's result stated a second time, as plain DuckDB SQL over the same tables. The tests compare the two.

``<job>.sql`` is one query. It may use the common table expressions in ``shared/`` by their file names.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def equivalent_sql() -> dict[str, str]:
    """A self-contained query for each job that has one, by the job's name."""
    return {
        name: with_shared_ctes(query)
        for name, query in _read_sql_files(_SQL_DIR).items()
    }


def with_shared_ctes(query: str) -> str:
    """A query preceded by the shared expressions that it needs, directly or through each other."""
    shared = _read_sql_files(_SQL_DIR / "shared")
    needed: dict[str, str] = {}

    def require(text: str, user: str | None) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", text):
            if name in shared and name != user and name not in needed:
                require(shared[name], name)
                needed[name] = f"{name} AS (\n{shared[name]})"

    require(query, None)
    definitions = ",\n".join(needed.values())
    return (
        f"WITH RECURSIVE {definitions}\nSELECT * FROM (\n{query})" if needed else query
    )


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }
