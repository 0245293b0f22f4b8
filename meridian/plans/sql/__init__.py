"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file reads the raw tables as views named after them. ``{other_job}`` in a file stands for
the rows of that job.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda job: f"(\n{reference_sql(job[1])})", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
