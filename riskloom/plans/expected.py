"""DuckDB reference queries that define expected job output independently of the Spark code.

``sql/<job>.sql`` contains a job's query over views named after the input tables. A ``${name}``
placeholder expands to another query or to a shared fragment in ``sql/shared``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def load_expected_sql() -> dict[str, str]:
    """Return the fully expanded query for each job that has one, keyed by job name."""
    templates = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {path.stem: expand(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))}
