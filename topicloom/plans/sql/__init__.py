"""DuckDB SQL reference implementations of the exact queries, over the same tables.

The statements favour readability over performance. A ``{{name}}`` placeholder expands to the
common table expressions in ``shared/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """Load the statement in ``name.sql`` and recursively expand its shared CTE placeholders."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_sql(f"shared/{match[1]}").rstrip(),
        template,
    )
