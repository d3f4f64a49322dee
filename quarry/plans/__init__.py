"""Jobs over the order-management and star-schema tables.

Every job is a function ``job(spark, base_dir) -> DataFrame`` that reads the tables
it needs from ``base_dir`` and returns a DataFrame.  Jobs that write (exports,
upserts, deletes) write to new folders under the shared checkpoint folder and return
what they read back.  Each job with a SQL statement of its result has it beside the
code in ``quarry/plans/sql/<job>.sql``; :func:`statement` loads it.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL statement of job ``name`` over views named like the tables."""
    return resources.files("quarry.plans").joinpath("sql", f"{name}.sql").read_text()
