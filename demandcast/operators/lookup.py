"""Small tables that large ones look values up in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.session import work_root

MAX_BROADCAST_ROWS = 100_000


def lookup_table(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute a table once and send it to every executor if it has at most ``max_rows`` rows.

    Rows joined with it then stay where they are. Joined by a shuffle on the plant, all rows
    of a large plant would meet in one task. A longer table is left to Spark's own choice.
    """
    work_root(table.sparkSession)
    kept = table.checkpoint()
    return F.broadcast(kept) if kept.count() <= max_rows else kept
