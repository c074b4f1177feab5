"""DuckDB statements that state what a job returns, for testing the jobs.

Each ``sql/<name>.sql`` file computes the result of the job of that name
over views named after the tables (``answer_log``, ``scoring_log``, ...).
Files starting with ``_`` are shared preludes, included with ``{passes}``,
``{sittings}``, ``{attempt_times}``, ``{users}``, ``{vocab}`` and ``{elapsed}``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDES = {"passes": "_passes", "sittings": "_sittings", "attempt_times": "_attempt_times", "users": "_users",
            "vocab": "_vocab", "elapsed": "_elapsed"}


@cache
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for _ in range(3):
        for key, file in PRELUDES.items():
            token = "{" + key + "}"
            if token in text:
                text = text.replace(token, (SQL_DIR / f"{file}.sql").read_text().strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
