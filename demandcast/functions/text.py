"""Text normalisation of codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java's (?U) makes \s the Unicode White_Space
# property: spaces, tabs, no-break spaces, ideographic space and the like).
_OUTER_WHITE_SPACE = r"(?U)^\s+|\s+$"
_ONLY_WHITE_SPACE = r"(?U)^\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_code(c) -> Column:
    """Upper-case and strip outer Unicode white space; inner text is unchanged and null
    stays null. Idempotent: cleaning twice equals cleaning once."""
    return F.regexp_replace(F.upper(_col(c)), _OUTER_WHITE_SPACE, "")


def clean_or_na(c) -> Column:
    """``clean_code`` with a missing value reported as the text 'NA'."""
    return F.coalesce(clean_code(c), F.lit("NA"))


def is_blank(c) -> Column:
    """True when the value is null or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(_ONLY_WHITE_SPACE)
