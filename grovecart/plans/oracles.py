"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the tables as views named after them and returns the same
columns as the job. The statements live beside their jobs; this module only
gathers them by job name.
"""

from __future__ import annotations


def all_sql() -> dict[str, str]:
    """Job name to reference SQL."""
    from grovecart.plans import baskets, census, patterns, tills

    out: dict[str, str] = {}
    for module in (baskets, census, patterns, tills):
        out.update(getattr(module, "REFERENCE_SQL", {}))
    return out
