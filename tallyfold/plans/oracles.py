"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<name>.sql`` file beside this module computes the same rows as the
job of that name, reading the delivered tables as views named after them.
Where a statement builds on another one, it holds that one's name in braces.
Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    """All reference statements by job name."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def whole(name: str) -> str:
        return re.sub(r"\{([a-z]\w+)\}", lambda found: f"({whole(found[1])})", texts[name])

    return {name: whole(name) for name in texts}
