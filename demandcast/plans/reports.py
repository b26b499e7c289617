"""Reports over order lines, prepared series and the forecast log. Each job takes the
session and the folder holding the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import TS
from demandcast.functions import clean_code, months_before
from demandcast.operators import analysis, dedupe, quality, similar_items
from demandcast.operators import forecast_log as flog
from demandcast.plans.preparation import prepared
from demandcast.session import new_work_dir
from demandcast.sources import read_forecast_log, read_order_lines, read_table


def weekly_demand_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible demand per plant, level-2 category and plant week."""
    return analysis.demand_by_category(prepared(spark, tables_dir).week_lines)


def top_items_per_org(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` cleaned items with the greatest demand per plant in the twelve months to
    the anchor."""
    e = prepared(spark, tables_dir).eligibility
    recent = e.positive.filter(F.col(TS).between(months_before(e.anchor, 12), e.anchor))
    return analysis.top_items(recent.withColumn("item_code", clean_code("item_code")), k)


def abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A/B/C class of each eligible item by cumulative share of its plant's demand."""
    return analysis.abc_classes(prepared(spark, tables_dir).weekly)


def demand_intermittency_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth / erratic / intermittent / lumpy class of each eligible series."""
    p = prepared(spark, tables_dir)
    return analysis.intermittency_classes(p.weekly, p.calendar)


def demand_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks far from the series' median week by a robust z-score."""
    return analysis.robust_outliers(prepared(spark, tables_dir).weekly)


def year_over_year_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of the plant's last 52 observed weeks against the 52 before."""
    p = prepared(spark, tables_dir)
    return analysis.year_over_year(p.weekly, p.calendar)


def series_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, volume and demand frequency of each eligible series."""
    p = prepared(spark, tables_dir)
    return analysis.history_summary(p.weekly, p.calendar)


def series_lifecycle_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, running or lapsed status of each (plant, cleaned item)."""
    e = prepared(spark, tables_dir).eligibility
    return analysis.lifecycle_status(e.positive, e.anchor)


def seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average eligible demand by ISO week of year, plant and level-2 category."""
    return analysis.seasonal_profile(prepared(spark, tables_dir).week_lines)


def item_plant_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants where each cleaned item is eligible, and its eligible volume."""
    return analysis.item_plant_coverage(prepared(spark, tables_dir).eligible)


def approx_frequent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned items holding at least 5% of a plant's order lines."""
    return analysis.frequent_items(read_order_lines(spark, tables_dir))


def approx_distinct_items_per_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct cleaned items per plant."""
    return analysis.distinct_items_estimate(read_order_lines(spark, tables_dir))


def approx_weekly_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of weekly eligible demand per plant."""
    return analysis.weekly_quantiles(prepared(spark, tables_dir).weekly)


def item_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw item codes that merge into one cleaned code."""
    return analysis.code_variants(read_order_lines(spark, tables_dir))


def uom_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ordered in more than one unit of measure."""
    return analysis.unit_conflicts(read_order_lines(spark, tables_dir))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, counts of defects in raw order lines."""
    return quality.data_quality_summary(read_order_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and collection week, lines loaded more than a week late."""
    return quality.late_arrivals(read_order_lines(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines loaded more than once, with copies, extracts and load period."""
    return dedupe.duplicate_load_report(read_order_lines(spark, tables_dir))


def forecast_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per logged forecast run."""
    return flog.run_summary(read_forecast_log(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run-to-run changes of the forecast for each plant, item and target week."""
    return flog.revisions(read_forecast_log(spark, tables_dir))


def forecast_accuracy_vs_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged forecasts scored against actual demand, per run and plant."""
    lines = read_order_lines(spark, tables_dir)
    e = prepared(spark, tables_dir).eligibility
    return flog.accuracy_vs_actuals(read_forecast_log(spark, tables_dir), e.positive, e.anchor)


def typed_forecast_log(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The text forecast log as typed, distinct rows. Rows that do not parse are written
    with the failing column to a quarantine table (under the shared work folder unless
    ``quarantine_dir`` is given)."""
    from demandcast.session import new_work_dir

    good, bad = flog.typed_rows(read_forecast_log(spark, tables_dir))
    target = quarantine_dir or new_work_dir(spark, "forecast-log-quarantine")
    bad.write.mode("append").parquet(target)
    return good


def upsert_current_forecasts(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the forecast log into a current-forecast table keyed by plant, item and
    target week; the newer run wins. Returns the table as stored."""
    from demandcast.session import new_work_dir
    from demandcast.sinks.current import merge_current_forecasts

    target = table_dir or new_work_dir(spark, "current-forecasts")
    return merge_current_forecasts(spark, target, read_forecast_log(spark, tables_dir))


def series_forecast_coverage(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per plant, how many eligible series the latest logged run forecasts, and how many not.
    The series it misses are stored as a table of ``org`` and ``item_code`` in ``out_dir``."""
    series = prepared(spark, tables_dir).eligibility.activity.filter("eligible")
    series = series.select("org", clean_code("item_code").alias("item_code")).distinct()
    log = read_forecast_log(spark, tables_dir).select(
        "org", "item_code", F.try_to_timestamp("run_date", F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("run_ts")
    )
    latest = log.agg(F.max("run_ts")).first()[0]
    run_ts = F.lit(latest).cast("timestamp_ntz")
    forecast = log.filter(F.col("run_ts") == run_ts).select("org", "item_code").distinct().withColumn("covered", F.lit(1))
    target = f"{out_dir or new_work_dir(spark, 'coverage')}/series"
    checked = series.join(forecast, ["org", "item_code"], "left").withColumn("covered", F.coalesce("covered", F.lit(0)))
    checked.write.partitionBy("covered").parquet(target)
    checked = spark.read.schema(checked.schema).parquet(target)
    return checked.groupBy("org").agg(
        F.first(run_ts).alias("run_ts"),
        F.count(F.lit(1)).alias("eligible_series"),
        F.sum("covered").cast("long").alias("covered_series"),
        F.sum(1 - F.col("covered")).cast("long").alias("missing_series"),
    )


def forecast_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's forecasts with the range that past errors of their series suggest."""
    e = prepared(spark, tables_dir).eligibility
    return flog.intervals(read_forecast_log(spark, tables_dir), e.positive, e.anchor)


def compare_configurations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model settings forecast better at each plant, by the runs that tried both on the same weeks."""
    e = prepared(spark, tables_dir).eligibility
    settings = read_table(spark, tables_dir, "forecast_settings")
    return flog.compare_configurations(read_forecast_log(spark, tables_dir), settings, e.positive, e.anchor)


def orders_vs_forecast_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each positive order line beside the forecast for its week that was known when it was placed."""
    return flog.forecast_in_force(prepared(spark, tables_dir).eligibility.positive, read_forecast_log(spark, tables_dir))


def similar_item_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items whose descriptions share at least four fifths of their words."""
    return similar_items.similar_items(read_order_lines(spark, tables_dir))
