"""DuckDB SQL that states what several report queries return, used to check them.

Each ``sql/<query>.sql`` file reads the tables as views named after them
(``player_registry``, ``stored_counters``, ``stat_files``, ...).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    folder = resources.files("statledger.operators") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
