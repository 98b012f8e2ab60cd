"""Plain SQL statements of what some jobs compute, one file per job.

They are written in the most direct relational form (shifted self-joins,
means of counts) over tables named like the inputs, so they check the
Spark jobs by an independent route.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored for job ``name``.

    A statement may embed another job's statement as a subquery by writing
    its name in double braces, e.g. ``{{build_feature_table}}``.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for other in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + other + "}}", reference_sql(other))
    return text


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
