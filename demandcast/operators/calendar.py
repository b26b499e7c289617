"""Plant calendars: each plant counts weeks in 168-hour blocks from its first eligible
order, so week numbers are plant-relative rather than calendar weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import QTY, TS
from demandcast.functions import clean_code, clean_or_na, week_number, week_start_date


def org_calendar(eligible: DataFrame, first: str = TS, last: str = TS) -> DataFrame:
    """One row per plant: origin timestamp, its date, last observed week and last date.

    ``eligible`` holds lines, or series with their ``first`` and ``last`` dates.
    """
    return (
        eligible.groupBy("org")
        .agg(F.min(first).alias("origin_ts"), F.max(last).alias("last_date"))
        .select(
            "org",
            "origin_ts",
            F.to_date("origin_ts").alias("min_date"),
            week_number("last_date", "origin_ts").alias("last_week"),
            "last_date",
        )
    )


def calendar_from_origins(
    eligible: DataFrame, origins: DataFrame, last: str = TS, first: str | None = None
) -> DataFrame:
    """A calendar whose origins are given (org, origin_ts) and whose last week is that of
    the plant's latest eligible line counted from the given origin. Plants without a given
    origin are left out or, with ``first``, start at their earliest date in that column."""
    spans = eligible.groupBy("org").agg(F.max(last).alias("last_date"), F.min(first or last).alias("_first"))
    given = spans.join(origins.select("org", F.col("origin_ts").alias("_given")), "org", "left" if first else "inner")
    return given.withColumn("origin_ts", F.coalesce("_given", "_first")).select(
        "org",
        "origin_ts",
        F.to_date("origin_ts").alias("min_date"),
        week_number("last_date", "origin_ts").alias("last_week"),
        "last_date",
    )


def assign_week_numbers(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Week number of every line plus cleaned item code, unit ('NA' when missing) and
    level-2 category, and its plant's ``last_week``.

    ``calendar`` is a calendar by series (org, item_code), so that a plant's lines stay spread
    over many tasks. Lines of series that it lacks are left out.
    """
    cal = calendar.select("org", "item_code", "origin_ts", "last_week")
    return number_weeks(lines.join(cal, ["org", "item_code"]))


def number_weeks(lines: DataFrame) -> DataFrame:
    """As ``assign_week_numbers``, for lines that carry their plant's ``origin_ts`` and
    ``last_week``; those without an origin are left out."""
    return lines.where(F.col("origin_ts").isNotNull()).select(
        "org",
        clean_code("item_code").alias("item_code"),
        TS,
        QTY,
        clean_or_na("uom").alias("uom"),
        clean_or_na("cn_2").alias("cn_2"),
        week_number(TS, "origin_ts").alias("week_number"),
        "last_week",
    )


def week_start_dates(keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Start date of each (org, week_number) in ``keys``."""
    return (
        keys.select("org", "week_number")
        .distinct()
        .join(calendar.select("org", "min_date"), "org")
        .select("org", "week_number", week_start_date("min_date", "week_number").alias("start_week_date"))
    )
