"""Training jobs: the stored feature table, per-plant scaling and encoding, and the
per-plant model set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.config import CATEGORICAL_FEATURES, DEFAULT, HISTORICAL, MODEL_FEATURES, QTY, ForecastConfig
from demandcast.ml import models
from demandcast.ml import prep as mlprep
from demandcast.plans.preparation import Preparation, prepared, read_by_org, require_rows, store_features, write_by_org
from demandcast.session import new_work_dir, path_exists
from demandcast.sources import read_order_lines


def prepare_demand_features(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, config: ForecastConfig = HISTORICAL
) -> DataFrame:
    """The whole preparation job. Stores the feature table partitioned by plant and the
    plant calendar under ``out_dir`` and returns the stored feature rows."""
    lines = read_order_lines(spark, tables_dir)
    require_rows(lines, "order lines")
    prep = Preparation(lines, config)
    out = out_dir or new_work_dir(spark, "prepared")
    features_path, _ = store_features(prep, out)
    return read_by_org(spark, features_path, prep.features.schema)


def _training_rows(prep: Preparation, train_window: int | None = None) -> DataFrame:
    features = prep.features  # comes first, as it stores the calendar
    return mlprep.training_rows(features, prep.config, train_window, prep.calendar)


def training_rows(spark: SparkSession, tables_dir: str, train_window: int | None = None) -> DataFrame:
    """Feature rows of the observed weeks, the rows each plant's model trains on."""
    return _training_rows(prepared(spark, tables_dir, HISTORICAL), train_window)


def feature_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant and numeric feature: mean, population standard deviation and scale."""
    train = _training_rows(prepared(spark, tables_dir, HISTORICAL))
    return mlprep.scaler_stats_long(mlprep.scaler_stats_wide(train))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows standardised with each plant's training statistics. Both are unfolded from
    the stored series, which takes less time than storing the much longer feature rows."""
    prep = prepared(spark, tables_dir, HISTORICAL)
    wide = mlprep.scaler_stats_wide(_training_rows(prep))
    return mlprep.apply_scaler(prep.features, wide)


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per plant, integer codes of unit, item, level-2 category and live flag."""
    return mlprep.category_codes(_training_rows(prepared(spark, tables_dir, HISTORICAL)))


class Trainer:
    """Fits the per-plant model set from a feature table and its plant calendar."""

    def __init__(self, spark: SparkSession, prep, config: ForecastConfig):
        """``prep`` is anything with ``features`` and ``calendar`` DataFrames, such as a
        ``Preparation`` or a ``Prepared``."""
        self.spark = spark
        self.prep = prep
        self.config = config

    def fit(self, set_path: str, parallelism: int = 8, on_saved=None, version: str = models.FIRST_VERSION) -> list[str]:
        """Stores scalers, codes and calendar of ``version``, then fits its plants not yet
        complete. Returns the plants fitted by this call."""
        spark, config, root = self.spark, self.config, set_path
        set_path = f"{root}/{version}"
        feats_path = f"{set_path}/features"
        if not path_exists(spark, f"{set_path}/scalers/_SUCCESS"):
            write_by_org(self.prep.features, feats_path)
        feats = read_by_org(spark, feats_path, self.prep.features.schema)
        train = mlprep.training_rows(feats, config)
        if not path_exists(spark, f"{set_path}/scalers/_SUCCESS"):
            codes = mlprep.order_by_demand(mlprep.category_codes(train), train, config.max_categories)
            codes.write.mode("overwrite").parquet(f"{set_path}/codes")
            self.prep.calendar.write.mode("overwrite").parquet(f"{set_path}/calendar")
            mlprep.scaler_stats_wide(train).write.mode("overwrite").parquet(f"{set_path}/scalers")
        codes = spark.read.parquet(f"{set_path}/codes")
        wide = spark.read.parquet(f"{set_path}/scalers")
        cards = mlprep.category_cardinality(codes)
        encoded = mlprep.encode(mlprep.apply_scaler(train, wide, keep_week=False), codes, cards)
        train_path = f"{set_path}/training"
        design = encoded.select("org", QTY, *[f"{c}_idx" if c in CATEGORICAL_FEATURES else c for c in MODEL_FEATURES])
        if not path_exists(spark, f"{train_path}/_SUCCESS"):
            write_by_org(design, train_path)
        plants = self.plants(spark, set_path, train)
        return models.train_model_set(
            spark, train_path, design.schema, root, plants, config, parallelism, on_saved, version
        )

    @staticmethod
    def plants(spark: SparkSession, set_path: str, train: DataFrame) -> list[dict]:
        """One dict per plant (a list as long as the plant count): calendar, training
        row count and category cardinalities."""
        cal = spark.read.parquet(f"{set_path}/calendar")
        counts = train.groupBy("org").agg(F.count(F.lit(1)).alias("training_rows"))
        card_counts = (
            spark.read.parquet(f"{set_path}/codes")
            .groupBy("org", "feature").agg(F.count(F.lit(1)).cast("int").alias("n"))
            .groupBy("org").agg(F.map_from_entries(F.collect_list(F.struct("feature", "n"))).alias("cardinalities"))
        )
        rows = cal.join(counts, "org").join(card_counts, "org", "left").collect()
        return [r.asDict() for r in rows]


class Prepared:
    """A feature table and plant calendar computed elsewhere."""

    def __init__(self, features: DataFrame, calendar: DataFrame):
        self.features = features
        self.calendar = calendar


def training_summary(spark: SparkSession, set_path: str) -> DataFrame:
    """One row per trained plant: training rows, last week, origin and feature count."""
    m = models.completed_orgs(spark, set_path)
    return m.select(
        "org",
        F.col("training_rows").cast("long"),
        F.col("last_week").cast("int"),
        "origin_ts",
        F.size("features").cast("int").alias("feature_count"),
    )


def train_org_models(
    spark: SparkSession,
    tables_dir: str,
    model_root: str | None = None,
    config: ForecastConfig = HISTORICAL,
    parallelism: int = 8,
) -> DataFrame:
    """Prepares the feature table, fits one model per plant on its observed weeks and
    stores the set keyed by plant as the current set under ``model_root``, where later
    sessions find it."""
    root = model_root or models.default_root(spark)
    lines = read_order_lines(spark, tables_dir)
    require_rows(lines, "order lines")
    prep = Preparation(lines, config).freeze()
    set_path = models.new_set_path(root)
    Trainer(spark, prep, config).fit(set_path, parallelism)
    models.point_current(spark, root, set_path)
    return training_summary(spark, set_path)


__all__ = ["DEFAULT", "Trainer", "train_org_models", "training_rows"]
