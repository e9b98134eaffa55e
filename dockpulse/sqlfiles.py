"""Reference SQL kept beside the operators, as a check of what they compute.

Each ``<package>/sql/<name>.sql`` file is the final SELECT of one query in
DuckDB's dialect; ``base.sql`` in the same folder holds the named relations
they share. :func:`reference_sql` joins the two into one statement that runs
over views named after the input tables.
"""

from __future__ import annotations

from importlib import resources


def available(package: str = "dockpulse.operators") -> list[str]:
    folder = resources.files(package) / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name != "base.sql")


def reference_sql(name: str, package: str = "dockpulse.operators") -> str:
    folder = resources.files(package) / "sql"
    base = (folder / "base.sql").read_text()
    body = (folder / f"{name}.sql").read_text()
    return f"WITH\n{base}\n{body}"
