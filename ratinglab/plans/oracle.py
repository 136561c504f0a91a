"""DuckDB SQL that states what a job returns, kept beside the jobs as a check.

Each ``sql/<job>.sql`` runs in DuckDB over views named after the input tables.
A file whose first line is ``-- with: <prelude>`` continues the WITH list of
``sql/<prelude>.sql``, so shared steps (cleaning, split, fit) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE_MARK = "-- with:"

# Files holding shared WITH steps rather than a job's result.
PRELUDES = {"model_inputs", "tuning_inputs", "tune_curves", "feed_inputs", "catalog_inputs", "list_inputs"}


def sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result (preludes excluded)."""
    return [p.stem for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in PRELUDES]


def sql_text(name: str) -> str:
    """The complete statement for ``name``, with its preludes expanded.

    ``-- with: a, b`` chains several preludes: the WITH list of ``b``
    continues that of ``a``.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith(PRELUDE_MARK):
        return text
    out = ""
    for i, prelude in enumerate(p.strip() for p in first[len(PRELUDE_MARK):].split(",")):
        part = sql_text(prelude).rstrip()
        if i > 0:
            part = re.sub(r"^WITH$", ",", part, count=1, flags=re.M)
        out += part + "\n"
    return out + rest
