"""SQL statements that state what each job returns, for checking the jobs.

Each ``<name>.sql`` is a standalone query over the store's tables registered as
views under their own names (users, visits, signup_batches, visit_batches,
load_runs, contacts, notes).  ``{{other}}`` includes another statement as a
subquery, so derived results reuse the statement of the load they build on.
They run in any engine with window functions and ``QUALIFY`` / ``DISTINCT ON``
(DuckDB), and are used by the tests as an independent statement of each result.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")

# Building blocks included by other statements, not results of their own.
HELPERS = {"signup_arrivals_checked", "users_after_load", "visits_after_load"}


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement(name: str) -> str:
    """The SQL text of ``name`` with every include expanded."""
    text = _strip_comments((_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return _INCLUDE.sub(lambda m: statement(m.group(1)), text).strip()


def names() -> list[str]:
    """Names of all result statements."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in HELPERS)
