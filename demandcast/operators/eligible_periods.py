"""When each series was eligible, for any past day, in one sweep over its order dates.

On a given day the rules look at a series' latest lines: the most recent ones must lie within
the active window and the tenth-latest within the frequency window. So between two orders a
series is eligible until the first of those lines leaves its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT, TS, ForecastConfig


def last_day_within(day: Column, months: int) -> Column:
    """The last day whose date ``months`` calendar months earlier, clamped to the month's end,
    is not after ``day``."""
    later = F.add_months(day, months)
    return F.when(day == F.last_day(day), F.last_day(later)).otherwise(later)


def eligibility_periods(positive: DataFrame, last_day: Column, config: ForecastConfig = DEFAULT) -> DataFrame:
    """One row per longest unbroken run of days on which a series met both rules, as seen at the
    day's start: ``first_day``, ``last_day`` and ``is_open``, whether it reaches ``last_day``.

    Only the latest lines of a day can matter, so a day's lines are counted first and no more of
    them are kept than the rules ask for. What is sorted of a series then grows with its days,
    not with its lines.
    """
    most = max(config.min_recent_lines, config.min_frequent_lines)
    day = F.to_date(TS)
    first_seen = F.when(F.col(TS) == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))
    days = positive.groupBy("org", "item_code", day.alias("day"), first_seen.alias("seen")).agg(F.count(F.lit(1)).alias("n"))
    latest = days.select("*", F.explode(F.sequence(F.lit(1), F.least("n", F.lit(most)))).alias("copy"))
    order = Window.partitionBy("org", "item_code").orderBy("day", "seen", "copy")
    recent = last_day_within(F.lag("day", config.min_recent_lines - 1).over(order), config.active_months)
    frequent = last_day_within(F.lag("day", config.min_frequent_lines - 1).over(order), config.frequent_months)
    until_next = F.coalesce(F.date_sub(F.lead("seen").over(order), 1), last_day)
    runs = latest.select(
        "org", "item_code", F.col("seen").alias("first"),
        F.when(recent.isNotNull() & frequent.isNotNull(), F.least(recent, frequent, until_next, last_day)).alias("last"),
    ).where(F.col("last") >= F.col("first"))
    by_day = Window.partitionBy("org", "item_code").orderBy("first")
    opens = F.coalesce(F.col("first") > F.date_add(F.lag("last").over(by_day), 1), F.lit(True))
    numbered = runs.withColumn("opens", opens.cast("int")).withColumn("period", F.sum("opens").over(by_day))
    return numbered.groupBy("org", "item_code", "period").agg(F.min("first").alias("first_day"), F.max("last").alias("last_day")).select(
        "org", "item_code", "first_day", "last_day", (F.col("last_day") == last_day).alias("is_open")
    )


def eligible_on(periods: DataFrame, day) -> DataFrame:
    """The series (org, item_code) that were eligible on ``day``, as a backtest from that day needs."""
    return periods.where(F.lit(day).between(F.col("first_day"), F.col("last_day"))).select("org", "item_code")
