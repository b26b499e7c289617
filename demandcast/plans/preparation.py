"""The preparation job, from raw order lines to the weekly feature table.

``Preparation`` builds each stage lazily from one input, so a query asking for an early
stage plans only that far, and later stages reuse the same DataFrames (Spark also reuses
identical exchanges within one plan).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import DATA_COLUMNS, DEFAULT, QTY, TS, ForecastConfig
from demandcast.functions import week_number
from demandcast.operators import calendar as cal
from demandcast.operators import features as feat
from demandcast.operators import repair, series
from demandcast.operators.eligibility import Eligibility
from demandcast.sources import read_order_lines


class Preparation:
    def __init__(
        self,
        lines: DataFrame,
        config: ForecastConfig = DEFAULT,
        origins: DataFrame | None = None,
        new_plants: bool = False,
        repeats: bool = True,
    ):
        """``origins`` (org, origin_ts), when given, fixes each plant's week origin, as
        when forecasting with models trained earlier; otherwise origins come from the
        eligible lines. With ``new_plants``, so do those of plants without a given one,
        which are left out otherwise. Without ``repeats``, the lines are known to be distinct."""
        self.new_plants = new_plants
        self.repeats = repeats
        self.lines = lines
        self.config = config
        self.origins = origins

    @cached_property
    def eligibility(self) -> Eligibility:
        return Eligibility(self.lines, self.config, self.repeats)

    @property
    def eligible(self) -> DataFrame:
        """Eligible lines, nine data columns."""
        return self.eligibility.eligible

    @cached_property
    def with_levels(self) -> DataFrame:
        return repair.with_category_levels(self.eligible)

    @cached_property
    def repaired(self) -> DataFrame:
        rep = repair.repair_attributes(self.with_levels)
        return rep.select(
            "org", "item_code", TS, QTY, "cn_1", "cn_2", "cn_3", "cn_4", "description", "uom", "run_no"
        )

    @cached_property
    def calendar(self) -> DataFrame:
        spans = self.eligibility.activity.filter("eligible")
        if self.origins is None:
            return cal.org_calendar(spans, "first_date", "last_date")
        return cal.calendar_from_origins(spans, self.origins, "last_date", "first_date" if self.new_plants else None)

    @cached_property
    def series_calendar(self) -> DataFrame:
        """The plant's origin and last week on each eligible series, with item codes as on the
        lines. Both are null at plants without a calendar, whose lines still count when
        attributes are repaired."""
        keys = self.eligibility.activity.filter("eligible").select("org", "item_code")
        return keys.join(self.calendar.select("org", "origin_ts", "last_week"), "org", "left")

    @cached_property
    def _calendar_lines(self) -> DataFrame:
        # One join both picks the eligible series' lines and gives them their calendar.
        lines = self.eligibility.positive.join(self.series_calendar, ["org", "item_code"])
        return repair.with_category_levels(lines)

    @cached_property
    def week_lines(self) -> DataFrame:
        return cal.number_weeks(repair.repair_attributes(self._calendar_lines))

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly demand. Repair does not touch quantities, dates or codes, so the roll-up
        reads the lines directly and skips the item-level repair."""
        plain = self.eligibility.positive.select("org", "item_code", TS, QTY, F.lit("NA").alias("uom"), F.lit("NA").alias("cn_2"))
        return series.weekly_demand(cal.assign_week_numbers(plain, self.series_calendar))

    @cached_property
    def series(self) -> DataFrame:
        """One row per series: weeks map, uom, cn_2, last_week.

        Lines of a series and week with the same unit and category are summed up before
        attributes are repaired, so that whole lines aren't moved and sorted for that."""
        lines = self._calendar_lines
        key = ["org", "item_code", "uom", "cn_2", "origin_ts", "last_week"]
        sums = lines.groupBy(*key, week_number(TS, "origin_ts")).agg(F.min(TS).alias(TS), F.sum(QTY).alias(QTY))
        sums = sums.select(*key, TS, QTY)
        return series.weekly_series(cal.number_weeks(repair.apply_fixes(sums, repair.attribute_fixes(lines))))

    @cached_property
    def grid(self) -> DataFrame:
        return series.explode_grid(self.series, self.config)

    def freeze(self) -> "Preparation":
        """Checkpoints the plant calendar and the per-series table to the shared
        checkpoint folder, so the stages that read them several times (grid, warm-up
        fills, training, forecast state, reports) do not recompute them from the lines.
        Both are small: one row per plant and one row per series. The positive lines, from
        which both come, are stored first and so cleared of repeats once."""
        if not getattr(self, "_frozen", False):
            self.eligibility.store()
            self.__dict__["calendar"] = self.calendar.checkpoint(eager=True)
            self.__dict__["series"] = self.series.checkpoint(eager=True)
            self._frozen = True
        return self

    @cached_property
    def features(self) -> DataFrame:
        if not self.config.causal:
            self.freeze()  # both the grid and the warm-up values read the series table
        return feat.feature_table(self.series, self.config)


def prepared(spark: SparkSession, tables_dir: str, config: ForecastConfig = DEFAULT) -> Preparation:
    return Preparation(read_order_lines(spark, tables_dir), config)


def write_by_org(df: DataFrame, path: str) -> None:
    """Stores ``df`` partitioned by plant, so a per-plant reader touches only its folder."""
    df.write.mode("overwrite").partitionBy("org").parquet(path)


def read_by_org(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads a table written by ``write_by_org`` with its declared schema, so plant codes
    stay text even when they look like numbers."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def store_features(prep: Preparation, out_dir: str) -> tuple[str, str]:
    """Writes the feature table partitioned by plant and the plant calendar; returns
    their paths. Training and forecasting read these instead of recomputing."""
    features_path = f"{out_dir}/features"
    calendar_path = f"{out_dir}/calendar"
    write_by_org(prep.features, features_path)
    prep.calendar.write.mode("overwrite").parquet(calendar_path)
    return features_path, calendar_path


def require_rows(df: DataFrame, what: str) -> None:
    """Raise a clear error when a required input is empty (a one-row probe, not a count)."""
    if df.isEmpty():
        raise ValueError(f"no {what}: nothing to prepare")


__all__ = ["DATA_COLUMNS", "Preparation", "prepared", "read_by_org", "require_rows", "store_features", "write_by_org"]


# Jobs over the stored ``order_lines`` table. Each takes the session and the folder that
# holds the tables and returns the stage's rows.

def dedupe_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with repeats on the nine data columns removed."""
    from demandcast.operators.dedupe import dedupe_lines

    return dedupe_lines(read_order_lines(spark, tables_dir))


def anchor_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anchor ("now") and its 3- and 12-month cut-offs."""
    from demandcast.operators.eligibility import anchor_timestamp as anchor

    return anchor(read_order_lines(spark, tables_dir))


def positive_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines that carry demand."""
    return prepared(spark, tables_dir).eligibility.positive


def split_category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its category path split into cn_1 .. cn_4."""
    return repair.with_category_levels(read_order_lines(spark, tables_dir))


def restore_leading_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with the leading zeros of its item code restored."""
    return repair.restore_leading_zeros(read_order_lines(spark, tables_dir).select(*DATA_COLUMNS))


def clean_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned item code, unit and level-2 category of every order line."""
    from demandcast.functions import category_level, clean_code, clean_or_na

    lines = read_order_lines(spark, tables_dir)
    return lines.select(
        "org",
        "item_code",
        clean_code("item_code").alias("item_code_clean"),
        "uom",
        clean_or_na("uom").alias("uom_clean"),
        clean_or_na(category_level("category_name", 2)).alias("cn_2_clean"),
    )


def active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series with a positive line in the active window before the anchor."""
    act = prepared(spark, tables_dir).eligibility.activity
    return act.filter("active").select("org", "item_code", "last_date", F.col("recent_lines").cast("long"))


def series_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive lines per series in the frequency window and whether they reach the threshold."""
    act = prepared(spark, tables_dir).eligibility.activity
    return act.select("org", "item_code", F.col("order_frequency").cast("long"), "frequent")


def eligible_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole positive history of every active and frequent series."""
    return prepared(spark, tables_dir).eligible


def eligibility_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each series was eligible, as known on each day."""
    from demandcast.operators import eligible_periods

    e = prepared(spark, tables_dir).eligibility
    return eligible_periods.eligibility_periods(e.positive, F.to_date(e.anchor), e.config)


def eligibility_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, series and lines surviving each filter."""
    from demandcast.operators.eligibility import eligibility_funnel as funnel

    e = prepared(spark, tables_dir).eligibility
    return funnel(e.positive, e.activity)


def attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose eligible lines disagree on cn_4, cn_2 or description."""
    return repair.attribute_conflicts(prepared(spark, tables_dir).with_levels)


def repair_item_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible lines with conflicting item attributes replaced by the latest line's."""
    return prepared(spark, tables_dir).repaired


def org_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's week origin and last observed week."""
    return prepared(spark, tables_dir).calendar


def assign_week_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible, repaired lines with cleaned codes and plant week numbers."""
    return prepared(spark, tables_dir).week_lines.drop("last_week")


def weekly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total demand per plant, cleaned item and plant week."""
    return prepared(spark, tables_dir).weekly


def series_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit and level-2 category of each series' first line."""
    return series.series_attributes(prepared(spark, tables_dir).week_lines)


def weekly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free weekly series, weeks 1 .. W + horizon."""
    return prepared(spark, tables_dir).grid.drop("last_week")


def week_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar start date of every plant week in the grid."""
    p = prepared(spark, tables_dir)
    weeks = p.calendar.select(
        "org", F.explode(F.sequence(F.lit(1), F.col("last_week") + p.config.horizon)).alias("week_number")
    )
    return cal.week_start_dates(weeks, p.calendar)


def grid_size_by_org(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, the size of the gap-filled grid."""
    return series.grid_size_by_org(prepared(spark, tables_dir).weekly)


def org_weekly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per plant and plant week with the week's start date."""
    from demandcast.functions import week_start_date

    p = prepared(spark, tables_dir)
    totals = p.weekly.groupBy("org", "week_number").agg(
        F.sum(QTY).alias("total_qty"), F.count(F.lit(1)).alias("items")
    )
    return totals.join(p.calendar.select("org", "min_date"), "org").select(
        "org", "week_number", "total_qty", "items", week_start_date("min_date", "week_number").alias("start_week_date")
    )


def _feature_subset(spark, tables_dir, cols):
    """Historical features that need no warm-up values, and so nothing of other items."""
    p = prepared(spark, tables_dir, DEFAULT.with_(causal=False))
    return feat.add_features(p.grid, p.config).select("org", "item_code", "week_number", *cols)


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand 1, 2, 4 and 8 weeks earlier on every grid row."""
    return _feature_subset(spark, tables_dir, [QTY, "lag_1", "lag_2", "lag_4", "lag_8"])


def rolling_mean_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing means including the current week, with the historical warm-up fill."""
    names = ["rolling_avg_2", "rolling_avg_4", "rolling_avg_8"]
    return demand_features(spark, tables_dir).select("org", "item_code", "week_number", *names)


def pct_change_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative change against 2, 4 and 8 weeks earlier."""
    return _feature_subset(spark, tables_dir, ["rolling_pct_change_2", "rolling_pct_change_4", "rolling_pct_change_8"])


def is_live_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the series had demand up to and including each week."""
    return _feature_subset(spark, tables_dir, ["is_live"])


def seasonality_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of the plant week over a 52-week year."""
    return _feature_subset(spark, tables_dir, ["week_sin", "week_cos"])


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the historical definitions (features read the current week)."""
    return prepared(spark, tables_dir, DEFAULT.with_(causal=False)).features


def causal_demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default feature table: rolling, change and live features see only earlier weeks."""
    return prepared(spark, tables_dir, DEFAULT).features
