"""Reference SQL for the batch jobs, one file per job, in a portable dialect (DuckDB).

The test suite runs each statement over the same Parquet tables, registered as views under their table
names, and compares the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
