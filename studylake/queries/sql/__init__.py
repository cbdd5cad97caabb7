"""Reference implementations of the queries in DuckDB SQL, over the same tables.

The SQL is written for clarity, not for scale, and the tests compare every query against it. Each file is
named after the result it computes, and an `{other_result}` placeholder expands to that result's query.
"""

import re
from functools import cache
from pathlib import Path


@cache
def stated_results() -> dict[str, Path]:
    """Return the reference SQL file paths, keyed by result name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Return standalone SQL for the named result, recursively expanding placeholders into subqueries."""
    template = stated_results()[name].read_text("utf-8")
    return re.sub(
        r"\{([a-z]+(?:_[a-z]+)+)\}",
        lambda match: f"(\n{plain_sql(match[1])})",
        template,
    )
