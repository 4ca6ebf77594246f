"""Reference SQL for the named queries, as an independent statement of their results.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered
as views under their own names (``sensor_feed_a``, ``order_feed``, ...). Files
whose names start with an underscore are shared building blocks (common
table expressions); a query file pulls one in with a line
``-- include: <block>``, which is replaced by the block's text. The test
suite runs both the Spark query and its reference SQL on small data and
compares the results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"^-- include: (\w+)\s*$", re.MULTILINE)


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    def block(match: re.Match) -> str:
        name = match.group(1)
        if name in seen:
            raise ValueError(f"recursive include of {name}")
        return _expand((SQL_DIR / f"_{name}.sql").read_text(), seen + (name,))

    return _INCLUDE.sub(block, text)


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, with shared blocks expanded."""
    return {path.stem: _expand(path.read_text()) for path in sorted(SQL_DIR.glob("*.sql"))
            if not path.stem.startswith("_")}
