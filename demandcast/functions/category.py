"""Dot-separated category paths such as ``MRO.ELECTRICAL.CABLE.COPPER``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = 4


def _parts(path) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    # '[.]' splits on a literal dot; limit -1 keeps empty parts such as 'A..B'.
    return F.split(path, "[.]", -1)


def category_level(path, level: int) -> Column:
    """The ``level``-th part (1-based) of the path, 'NA' when the path is null or shorter.
    Parts after the fourth are ignored by callers that take four levels."""
    return F.coalesce(F.get(_parts(path), level - 1), F.lit("NA"))


def category_levels(path, prefix: str = "cn_") -> list[Column]:
    """Columns ``cn_1`` .. ``cn_4``, never null."""
    return [category_level(path, i).alias(f"{prefix}{i}") for i in range(1, LEVELS + 1)]
