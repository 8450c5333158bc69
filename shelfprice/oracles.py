"""DuckDB statements of what some jobs return, used as tests of the jobs.

Each ``.sql`` file beside the job code (``shelfprice/plans``,
``shelfprice/streaming``) is named after the job it states and
reads the input tables as views of the same names.  Only jobs whose result SQL
can state exactly have one.
"""

from __future__ import annotations

import os

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
SQL_DIRS = [os.path.join(PACKAGE_DIR, "plans"), os.path.join(PACKAGE_DIR, "streaming")]


def all_sql() -> dict[str, str]:
    out = {}
    for folder in SQL_DIRS:
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
