"""Jobs: each reads the tables of a data folder and returns a result table.

Every job function takes ``(spark, data_dir)`` so that it can run against
any folder that holds the flow tables as ``<name>.parquet``.
"""

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect, tables as views) stating what a job returns."""
    with open(os.path.join(_HERE, f"{name}.sql")) as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Jobs that ship a reference SQL file."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
