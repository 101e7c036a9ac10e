"""SQL statements of job results, written for DuckDB over the lake tables registered as views.

Each file states what one job returns in plain SQL; the tests run it and
compare the job's rows with it.  A file may use another job's result as a
subquery by writing ``@name@``, which is replaced by that file's SQL in
parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_REF = re.compile(r"@([a-z0-9_]+)@")


def load_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return _REF.sub(lambda m: "(" + load_sql(m.group(1)).strip().rstrip(";") + ")", text)


def available() -> list[str]:
    """Jobs with a SQL statement; files starting with '_' are shared parts, not jobs."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
