"""DuckDB SQL that states what some named jobs return, used by the test suite.

Each ``NAME.sql`` runs over the raw tables registered as views under their own
names (task_log, nonworking_days, ...) and returns the rows job NAME returns.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
