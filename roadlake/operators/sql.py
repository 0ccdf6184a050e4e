"""Reference SQL (DuckDB dialect) stating what the main relations contain.

The layer chain lives in ``layers.sql`` as common table expressions over the
views ``ingest_batches`` and ``raw_records``; a relation's reference query is
that chain plus its final SELECT. The test suite runs these queries in DuckDB
and compares them with the Spark jobs row for row.
"""

from __future__ import annotations

from importlib.resources import files

LAYERS_SQL = files(__package__).joinpath("layers.sql").read_text(encoding="utf-8")


def layer_sql(final_select: str) -> str:
    """A complete query: the layer chain followed by ``final_select``."""
    return f"{LAYERS_SQL}\n{final_select}\n"
