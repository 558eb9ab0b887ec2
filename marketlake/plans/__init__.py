"""Jobs over the stored tables, one module per subject.

Beside the modules lie ``<job>.sql`` files: DuckDB SQL stating the result of
jobs that plain SQL can express, over the stored tables as views of the same
names.  The test suite compares every such job with its file.
"""

from __future__ import annotations

import os

FOLDER = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """Text of the SQL that states the result of job ``name``."""
    with open(os.path.join(FOLDER, f"{name}.sql")) as fh:
        return fh.read()


def available() -> list[str]:
    """Names of the jobs that have SQL beside them."""
    return sorted(f[:-4] for f in os.listdir(FOLDER) if f.endswith(".sql"))
