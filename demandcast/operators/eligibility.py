"""Which plant-item series are forecast: anchor, positive lines and the recency and
frequency rules.

The anchor (the latest collection date of all lines) stands for "now". It is a one-row
aggregate used as an uncorrelated scalar subquery, so Spark computes it once and every
executor sees it as a constant; no driver round trip and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import DATA_COLUMNS, DEFAULT, QTY, TS, ForecastConfig
from demandcast.functions import is_positive_qty, months_before
from demandcast.session import new_work_dir


def anchor_of(lines: DataFrame) -> Column:
    """The anchor as a scalar column: greatest non-null collection date over all rows,
    whatever their quantity. Duplicates do not change a maximum, so raw lines serve."""
    return lines.select(F.max(TS)).scalar()


def anchor_timestamp(lines: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """One row: the anchor and its two look-back cut-offs."""
    return lines.agg(F.max(TS).alias("anchor")).select(
        "anchor",
        months_before("anchor", config.active_months).alias(f"lookback_{config.active_months}"),
        months_before("anchor", config.frequent_months).alias(f"lookback_{config.frequent_months}"),
    )


def positive_lines(distinct_lines: DataFrame) -> DataFrame:
    """Lines that carry demand: quantity above zero and not NaN, with a plant, an item and
    a date. Zero, negative and missing quantities are dropped, never netted."""
    return distinct_lines.filter(
        is_positive_qty(QTY) & F.col("org").isNotNull() & F.col("item_code").isNotNull() & F.col(TS).isNotNull()
    )


def series_activity(positive: DataFrame, anchor: Column, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Per series (org, item_code as stored): latest positive date, positive lines in the
    active window, in the frequency window and overall, and the eligibility flags.

    One aggregation serves both rules; it is partial on the map side, so the hot item
    is combined before the shuffle.
    """
    ts = F.col(TS)
    flagged = positive.select(
        "org",
        "item_code",
        TS,
        ts.between(months_before(anchor, config.active_months), anchor).alias("_in_active"),
        ts.between(months_before(anchor, config.frequent_months), anchor).alias("_in_frequent"),
    )
    return (
        flagged.groupBy("org", "item_code")
        .agg(
            F.max(TS).alias("last_date"),
            F.min(TS).alias("first_date"),
            F.count_if("_in_active").alias("recent_lines"),
            F.count_if("_in_frequent").alias("order_frequency"),
            F.count(F.lit(1)).alias("positive_lines"),
        )
        .withColumn("active", F.col("recent_lines") >= config.min_recent_lines)
        .withColumn("frequent", F.col("order_frequency") >= config.min_frequent_lines)
        .withColumn("eligible", F.col("active") & F.col("frequent"))
    )


def eligible_lines(positive: DataFrame, activity: DataFrame) -> DataFrame:
    """The whole positive history of every eligible series.

    A left-semi join on the series key; AQE broadcasts the key side when its runtime size
    is under the broadcast threshold, and otherwise splits skewed partitions of the
    sort-merge join.
    """
    keys = activity.filter("eligible").select("org", "item_code")
    return positive.join(keys, ["org", "item_code"], "left_semi")


class Eligibility:
    """The shared front of every preparation query, built once per input."""

    def __init__(self, lines: DataFrame, config: ForecastConfig = DEFAULT, repeats: bool = True):
        """Without ``repeats``, the lines are known to be distinct."""
        from demandcast.operators.dedupe import dedupe_lines

        self.config = config
        self.distinct = dedupe_lines(lines) if repeats else lines.select(*DATA_COLUMNS)
        self.anchor = anchor_of(lines)
        self._use(positive_lines(self.distinct))

    def _use(self, positive: DataFrame) -> None:
        self.positive = positive
        self.activity = series_activity(positive, self.anchor, self.config)
        self.eligible = eligible_lines(positive, self.activity)

    def store(self) -> None:
        """Stores the positive lines and the series, for jobs that read them several times:
        removing repeats is the costliest step of the preparation."""
        path = new_work_dir(self.positive.sparkSession, "positive-lines")
        self.positive.write.parquet(path)
        self._use(self.positive.sparkSession.read.schema(self.positive.schema).parquet(path))
        self.activity = self.activity.checkpoint()
        self.eligible = eligible_lines(self.positive, self.activity)


def eligibility_funnel(positive: DataFrame, activity: DataFrame) -> DataFrame:
    """Per plant: series and lines surviving each filter."""
    return activity.groupBy("org").agg(
        F.count(F.lit(1)).alias("series"),
        F.count_if("active").alias("active"),
        F.count_if("eligible").alias("eligible"),
        F.sum("positive_lines").cast("long").alias("positive_lines"),
        F.coalesce(F.sum(F.when(F.col("eligible"), F.col("positive_lines"))), F.lit(0)).cast("long").alias("eligible_lines"),
    )
