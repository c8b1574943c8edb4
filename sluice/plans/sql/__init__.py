"""DuckDB SQL that states what a query returns, used to test the Spark jobs.

Each file computes one query's result over the tables registered as views
under their names (``text_lines``, ``shipment_records``, ...). Timestamps
come out as UTC without a zone.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
