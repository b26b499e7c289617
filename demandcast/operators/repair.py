"""Item attributes that must agree across all of an item's lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import TS
from demandcast.functions import category_levels, clean_code

REPAIRED_COLUMNS = ("cn_4", "cn_2", "description")


def with_category_levels(lines: DataFrame) -> DataFrame:
    """Adds ``cn_1`` .. ``cn_4`` split from ``category_name`` ('NA' when missing)."""
    return lines.select("*", *category_levels("category_name"))


def attribute_conflicts(lines: DataFrame, columns=REPAIRED_COLUMNS) -> DataFrame:
    """Items (as stored, across plants) with more than one distinct non-null value in any
    of ``columns``, with the distinct counts."""
    counts = [F.count_distinct(c).alias(f"n_{c}") for c in columns]
    out = lines.groupBy("item_code").agg(*counts)
    return out.filter(" OR ".join(f"n_{c} > 1" for c in columns))


def _latest_line_key():
    # Latest line first: greatest date, then smallest cn_2, cn_4, description with nulls
    # last. min() over this struct picks it; (is null, value) pairs put nulls last.
    neg_micros = -F.timestamp_diff("MICROSECOND", F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)), F.col(TS))
    parts = [neg_micros.alias("k")]
    for c in ("cn_2", "cn_4", "description"):
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def attribute_fixes(lines: DataFrame, columns=REPAIRED_COLUMNS) -> DataFrame:
    """The latest line's values (``_fix_<column>``) of every item whose lines disagree on any
    of ``columns``.

    Conflict detection uses min != max (a null is never a conflict). An item has far fewer
    sets of values than lines, so the lines are reduced to these before texts are compared.
    """
    seen = lines.groupBy("item_code", *columns).agg(F.max(TS).alias(TS))
    conflict = None
    for c in columns:
        flag = F.coalesce(F.min(c) != F.max(c), F.lit(False))
        conflict = flag if conflict is None else (conflict | flag)
    return (
        seen.groupBy("item_code")
        .agg(conflict.alias("_conflict"), F.min(_latest_line_key()).alias("_latest"))
        .filter("_conflict")
        .select("item_code", *[F.col(f"_latest.{c}").alias(f"_fix_{c}") for c in columns], F.lit(True).alias("_fixed"))
    )


def apply_fixes(lines: DataFrame, fixes: DataFrame, columns=REPAIRED_COLUMNS) -> DataFrame:
    """``lines`` with those of ``columns`` that they have replaced by the item's fix, if any."""
    joined = lines.join(fixes, "item_code", "left")
    out = [
        F.when(F.col("_fixed"), F.col(f"_fix_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in lines.columns
    ]
    return joined.select(*out)


def repair_attributes(lines: DataFrame, columns=REPAIRED_COLUMNS) -> DataFrame:
    """For every item whose lines disagree on any of ``columns``, copy the latest line's
    values of all of them (nulls included) to all its lines; other items are unchanged.
    Only conflicting items reach the join."""
    return apply_fixes(lines, attribute_fixes(lines, columns), columns)


def restore_leading_zeros(lines: DataFrame) -> DataFrame:
    """Give numeric item codes back the leading zeros that other lines of the item still have.

    Codes that differ only in leading zeros are one item, at whatever plant. A shorter code
    becomes the item's longest one; every other code stays as stored. ``original_item_code``
    keeps the code as it was. Only items written with several lengths are looked up, and
    lines without a numeric code are not shuffled.
    """
    code = clean_code("item_code")
    numeric = F.coalesce(code.rlike("^[0-9]+$"), F.lit(False))
    digits = F.regexp_replace(code, "^0+", "")
    length = F.length(code)
    full = (
        lines.where(numeric)
        .groupBy(digits.alias("_digits"))
        .agg(F.max(length).alias("_length"), F.min(length).alias("_shortest"))
        .where("_shortest < _length")
        .select("_digits", "_length")
    )
    columns = [c for c in lines.columns if c != "item_code"]
    found = lines.where(numeric).withColumn("_digits", digits).join(full, "_digits", "left")
    restored = F.when(length < F.col("_length"), F.lpad(code, F.col("_length"), F.lit("0"))).otherwise(F.col("item_code"))
    numbered = found.select(*columns, restored.alias("item_code"), F.col("item_code").alias("original_item_code"))
    others = lines.where(~numeric).withColumn("original_item_code", F.col("item_code"))
    return others.unionByName(numbered)
