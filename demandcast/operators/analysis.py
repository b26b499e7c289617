"""Analytical views over the prepared series: rankings, classifications and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import QTY, TS
from demandcast.operators.lookup import lookup_table
from demandcast.operators.ordered import positions_within_groups


def top_items(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per plant, the ``k`` codes with the greatest total quantity (ties by code).

    The rank filter lets Spark insert a partial window-group limit before the shuffle,
    so each map task forwards at most ``k`` rows per plant.
    """
    totals = lines.groupBy("org", "item_code").agg(F.sum(QTY).alias("total_qty"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("org").orderBy(F.col("total_qty").desc(), F.col("item_code").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("org", F.col("rank").cast("int"), "item_code", "total_qty", "lines")
    )


def abc_classes(weekly: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Items classed A, B or C by the cumulative share of the plant total of the items
    ranked above them. The running sum is computed by range partitions, not by one task
    per plant."""
    totals = weekly.groupBy("org", "item_code").agg(F.sum(QTY).alias("total_qty"))
    ranked = positions_within_groups(
        totals, ["org"], [F.col("total_qty").desc(), F.col("item_code").asc()], sum_cols=["total_qty"]
    )
    # Plant totals from the stored ranking, not from the lines again.
    org_totals = ranked.groupBy("org").agg(F.sum("total_qty").alias("_org_total"))
    out = ranked.join(org_totals, "org").select(
        "org",
        "item_code",
        "total_qty",
        (F.col("total_qty") / F.col("_org_total")).alias("share"),
        (F.col("total_qty_before") / F.col("_org_total")).alias("prior_share"),
    )
    return out.withColumn(
        "abc_class",
        F.when(F.col("prior_share") < a_share, "A").when(F.col("prior_share") < b_share, "B").otherwise("C"),
    )


def intermittency_classes(weekly: DataFrame, calendar: DataFrame, adi_cut: float = 1.32, cv2_cut: float = 0.49) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy from the average interval between demand
    weeks (ADI) and the squared coefficient of variation of non-zero weeks (CV2)."""
    positive = weekly.filter(F.col(QTY) > 0)
    stats = positive.groupBy("org", "item_code").agg(
        F.count(F.lit(1)).alias("nonzero_weeks"),
        F.avg(QTY).alias("_mean"),
        F.stddev_pop(QTY).alias("_std"),
    )
    out = stats.join(calendar.select("org", "last_week"), "org").select(
        "org",
        "item_code",
        "nonzero_weeks",
        (F.col("last_week") / F.col("nonzero_weeks")).alias("adi"),
        F.when(F.col("nonzero_weeks") > 1, F.pow(F.col("_std") / F.col("_mean"), 2)).otherwise(F.lit(0.0)).alias("cv2"),
    )
    smooth = F.col("adi") < adi_cut
    even = F.col("cv2") < cv2_cut
    return out.withColumn(
        "pattern",
        F.when(smooth & even, "smooth").when(smooth, "erratic").when(even, "intermittent").otherwise("lumpy"),
    )


def robust_outliers(weekly: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Weeks whose robust z-score (distance from the series median in units of 1.4826 x
    the median absolute deviation) exceeds ``threshold``.

    Both medians are window aggregates over the series, which share one shuffle and one
    sort; a series holds at most one row per plant week.
    """
    w = Window.partitionBy("org", "item_code")
    q = F.col(QTY)
    with_median = weekly.select("org", "item_code", "week_number", QTY, F.median(q).over(w).alias("median_qty"))
    with_mad = with_median.withColumn("_mad", F.median(F.abs(q - F.col("median_qty"))).over(w))
    scored = with_mad.filter(F.col("_mad") > 0).select(
        "org",
        "item_code",
        "week_number",
        QTY,
        "median_qty",
        ((q - F.col("median_qty")) / (F.lit(1.4826) * F.col("_mad"))).alias("robust_z"),
    )
    return scored.filter(F.abs(F.col("robust_z")) > threshold)


def year_over_year(weekly: DataFrame, calendar: DataFrame, period: int = 52) -> DataFrame:
    """Demand in the plant's last ``period`` observed weeks against the ``period`` before."""
    w = F.col("week_number")
    last = F.col("last_week")
    joined = weekly.join(lookup_table(calendar.select("org", "last_week")), "org")
    out = joined.groupBy("org", "item_code").agg(
        F.coalesce(F.sum(F.when(w.between(last - (period - 1), last), F.col(QTY))), F.lit(0.0)).alias("last_52"),
        F.coalesce(F.sum(F.when(w.between(last - (2 * period - 1), last - period), F.col(QTY))), F.lit(0.0)).alias("prior_52"),
    )
    return out.withColumn(
        "change", F.when(F.col("prior_52") != 0, F.col("last_52") / F.col("prior_52") - 1.0)
    )


def history_summary(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series: first and last week with demand, volume, demand weeks, mean over the
    plant's observed weeks and the largest week."""
    positive = weekly.filter(F.col(QTY) > 0)
    stats = positive.groupBy("org", "item_code").agg(
        F.min("week_number").alias("first_week"),
        F.max("week_number").alias("last_week"),
        F.sum(QTY).alias("total_qty"),
        F.count(F.lit(1)).alias("weeks_with_demand"),
        F.max(QTY).alias("max_weekly"),
    )
    return stats.join(calendar.select("org", F.col("last_week").alias("_w")), "org").select(
        "org",
        "item_code",
        "first_week",
        "last_week",
        "total_qty",
        "weeks_with_demand",
        (F.col("total_qty") / F.col("_w")).alias("mean_weekly"),
        F.greatest(F.col("max_weekly"), F.lit(0.0)).alias("max_weekly"),
    )


def lifecycle_status(positive: DataFrame, anchor: Column, months_new: int = 3, months_window: int = 12) -> DataFrame:
    """New, running or lapsed per (org, cleaned code) relative to the anchor."""
    from demandcast.functions import clean_code, months_before

    ts = F.col(TS)
    flagged = positive.select(
        "org",
        clean_code("item_code").alias("item_code"),
        TS,
        ts.between(months_before(anchor, months_window), anchor).alias("_in_window"),
        months_before(anchor, months_new).alias("_new_cut"),
    )
    out = flagged.groupBy("org", "item_code").agg(
        F.min(TS).alias("first_date"),
        F.max(TS).alias("last_date"),
        F.count_if("_in_window").alias("lines_12"),
        F.first("_new_cut").alias("_cut"),
    )
    status = (
        F.when(F.col("first_date") >= F.col("_cut"), "new")
        .when(F.col("last_date") < F.col("_cut"), "lapsed")
        .otherwise("running")
    )
    return out.select("org", "item_code", "first_date", "last_date", "lines_12", status.alias("status"))


def seasonal_profile(week_lines: DataFrame) -> DataFrame:
    """Demand by ISO week of year per plant and level-2 category, averaged over the ISO
    years in which that week had lines."""
    iso = week_lines.select(
        "org",
        "cn_2",
        F.weekofyear(TS).alias("iso_week"),
        F.expr(f"extract(YEAROFWEEK FROM {TS})").alias("iso_year"),
        QTY,
    )
    out = iso.groupBy("org", "cn_2", "iso_week").agg(
        F.sum(QTY).alias("total_qty"), F.count_distinct("iso_year").alias("years")
    )
    return out.withColumn("avg_qty", F.col("total_qty") / F.col("years"))


def demand_by_category(week_lines: DataFrame) -> DataFrame:
    """Demand, distinct items and lines per plant, level-2 category and plant week."""
    return week_lines.groupBy("org", "cn_2", "week_number").agg(
        F.sum(QTY).alias("total_qty"),
        F.count_distinct("item_code").alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )


def item_plant_coverage(eligible: DataFrame) -> DataFrame:
    """Per cleaned code: plants where it is eligible, their sorted list and the volume."""
    from demandcast.functions import clean_code

    coded = eligible.select(clean_code("item_code").alias("item_code"), "org", QTY)
    return coded.groupBy("item_code").agg(
        F.count_distinct("org").alias("plants"),
        F.array_sort(F.collect_set("org")).alias("plant_list"),
        F.sum(QTY).alias("total_qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def frequent_items(lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per plant, cleaned codes holding at least ``min_share`` of the plant's lines.

    Counting is a single scan with map-side combining of (plant, code) counts; shares
    are then exact, which meets any approximate bound.
    """
    from demandcast.functions import clean_code

    coded = lines.filter(F.col("org").isNotNull() & F.col("item_code").isNotNull()).select(
        "org", clean_code("item_code").alias("item_code")
    )
    counts = coded.groupBy("org", "item_code").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("org").agg(F.sum("_n").alias("_total"))
    return (
        counts.join(totals, "org")
        .select("org", "item_code", (F.col("_n") / F.col("_total")).alias("share_estimate"))
        .filter(F.col("share_estimate") >= min_share)
    )


def distinct_items_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per plant: exact line count and a HyperLogLog++ estimate of distinct cleaned codes
    (relative standard deviation ``rsd``); memory per plant is fixed by ``rsd``."""
    from demandcast.functions import clean_code

    coded = lines.filter(F.col("org").isNotNull() & F.col("item_code").isNotNull())
    return coded.groupBy("org").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(clean_code("item_code"), rsd).cast("double").alias("items_estimate"),
    )


def weekly_quantiles(weekly: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per plant: the number of weekly rows and approximate 50th and 90th percentiles
    (rank error at most n / accuracy), from a mergeable quantile sketch."""
    q = F.percentile_approx(QTY, [0.5, 0.9], accuracy)
    return weekly.groupBy("org").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "org", "rows", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90")
    )


def code_variants(lines: DataFrame, column: str = "item_code") -> DataFrame:
    """Cleaned codes reached from more than one raw code."""
    from demandcast.functions import clean_code

    rows = lines.filter(F.col(column).isNotNull()).select(clean_code(column).alias("_code"), F.col(column), "org")
    return (
        rows.groupBy("_code")
        .agg(
            F.array_sort(F.collect_set(column)).alias("variants"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("org").alias("orgs"),
        )
        .filter(F.size("variants") > 1)
        .select(F.col("_code").alias("item_code"), "variants", "lines", "orgs")
    )


def unit_conflicts(lines: DataFrame) -> DataFrame:
    """Cleaned codes ordered in more than one cleaned unit, across plants."""
    from demandcast.functions import clean_code

    rows = lines.filter(F.col("item_code").isNotNull() & F.col("uom").isNotNull()).select(
        clean_code("item_code").alias("item_code"), clean_code("uom").alias("unit"), "org"
    )
    rows = rows.filter(F.col("unit") != "")
    return (
        rows.groupBy("item_code")
        .agg(
            F.array_sort(F.collect_set("unit")).alias("units"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("org").alias("plants"),
        )
        .filter(F.size("units") > 1)
    )
