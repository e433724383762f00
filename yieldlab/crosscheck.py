"""Load DuckDB reference SQL used to independently verify the dataset queries.

Each package stores one file per query in its ``sql`` directory. A statement reads the dataset's
tables by name and can include a shared definition from ``sources/sql`` as ``{{name}}``.
"""

import re
import sys
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def load_duckdb_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = (
        Path(sys.modules[query.__module__].__file__).parent
        / "sql"
        / f"{query.__name__}.sql"
    )
    return _render_sql_template(path) if path.exists() else None


def load_shared_sql(name: str) -> str:
    """Load a shared SQL definition by name, such as ``valid_tests``."""
    return _render_sql_template(_SHARED_SQL_DIR / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_shared_sql(match[1])})", template
    )
