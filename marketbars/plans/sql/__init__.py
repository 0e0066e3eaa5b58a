"""SQL statements of what the jobs return, one ``<job>.sql`` file each, for
DuckDB over views named after the tables. Tests compare each job with its
statement."""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
