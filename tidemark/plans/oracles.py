"""Reference SQL of the queries, for DuckDB over the same tables.

Each ``sql/<query>.sql`` states a query's result independently of the Spark
plan (plain windows and joins over the tables registered as views under their
own names), so tests can compare the two. Queries whose result depends on
byte-level hashing, streaming or randomness have no file here; they are
tested against Python models instead.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file shipped with the package."""
    folder = resources.files("tidemark.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
