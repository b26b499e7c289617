"""Training rows, scaler statistics and category codes, all fitted per plant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import CATEGORICAL_FEATURES, DEFAULT, NUMERIC_FEATURES, QTY, ForecastConfig
from demandcast.operators.lookup import lookup_table
from demandcast.operators.ordered import positions_within_groups

ZERO_STD = 1e-12


def training_rows(
    features: DataFrame, config: ForecastConfig = DEFAULT, train_window: int | None = None, calendar: DataFrame | None = None
) -> DataFrame:
    """Observed weeks only: per plant, weeks before ``max week - horizon + 1`` (the padded
    future weeks are exactly the held-back weeks); with ``train_window`` k, only the
    latest k of them. A ``calendar`` (org, last_week) spares a search for each plant's last week."""
    k = train_window if train_window is not None else config.train_window
    if calendar is not None:
        bounds = calendar.select("org", (F.col("last_week") + 1).alias("_cut"))
    else:
        bounds = features.groupBy("org").agg((F.max("week_number") - config.horizon + 1).alias("_cut"))
    rows = features.join(lookup_table(bounds), "org").filter(F.col("week_number") < F.col("_cut"))
    if k:
        rows = rows.filter(F.col("week_number") >= F.col("_cut") - k)
    return rows.drop("_cut")


def scaler_stats_wide(train: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """One row per plant: ``<f>_mean`` and ``<f>_scale`` (population standard deviation,
    1.0 when it is zero) for every numeric feature."""
    aggs = []
    for f in numeric:
        col = F.col(f).cast("double")
        aggs += [F.avg(col).alias(f"{f}_mean"), F.stddev_pop(col).alias(f"{f}_std")]
    stats = train.groupBy("org").agg(*aggs)
    return stats.select(
        "org",
        *[c for f in numeric for c in (
            F.col(f"{f}_mean"),
            F.col(f"{f}_std"),
            F.when(F.col(f"{f}_std") < ZERO_STD, F.lit(1.0)).otherwise(F.col(f"{f}_std")).alias(f"{f}_scale"),
        )],
    )


def scaler_stats_long(wide: DataFrame, numeric=NUMERIC_FEATURES) -> DataFrame:
    """(org, feature, mean, std, scale), one row per plant and numeric feature."""
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}_mean").alias("mean"), F.col(f"{f}_std").alias("std"),
                 F.col(f"{f}_scale").alias("scale"))
        for f in numeric
    ])
    return wide.select("org", F.explode(entries).alias("s")).select("org", "s.feature", "s.mean", "s.std", "s.scale")


def apply_scaler(rows: DataFrame, wide: DataFrame, numeric=NUMERIC_FEATURES, keep_week: bool = True) -> DataFrame:
    """(x - mean) / scale per plant. ``week_number`` keeps its value and its scaled
    value goes to ``week_number_scaled`` when ``keep_week``."""
    joined = rows.join(lookup_table(wide), "org")
    out = []
    for c in rows.columns:
        if c in numeric and not (keep_week and c == "week_number"):
            out.append(((F.col(c) - F.col(f"{c}_mean")) / F.col(f"{c}_scale")).alias(c))
        else:
            out.append(F.col(c))
    if keep_week and "week_number" in numeric:
        out.append(((F.col("week_number") - F.col("week_number_mean")) / F.col("week_number_scale")).alias("week_number_scaled"))
    return joined.select(*out)


def _category_values(train: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in categorical])
    return train.select("org", F.explode(entries).alias("e")).select("org", "e.feature", "e.value").distinct()


def category_codes(train: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """(org, feature, value, code): the distinct values of each categorical feature among
    a plant's training rows, numbered 0, 1, ... in code-point order. A value not seen in
    training maps to the shared unseen code (the number of distinct values).

    Numbering uses the distributed rank, so a plant with many items is not sorted in a
    single task."""
    values = _category_values(train, categorical).filter(F.col("value").isNotNull())
    ranked = positions_within_groups(values, ["org", "feature"], ["value"])
    return ranked.select("org", "feature", "value", F.col("position").cast("int").alias("code"))


def order_by_demand(codes: DataFrame, train: DataFrame, max_values: int, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """``codes`` with the values of every feature that has more than ``max_values`` at a
    plant numbered by their mean demand in the training rows instead.

    Trees can split such codes like a number. As categories they are sorted anew in every tree
    node, in a time that MLlib lets grow with the square of their number."""
    many = category_cardinality(codes).where(F.col("n_values") > max_values).select("org", "feature").collect()
    if not many:
        return codes
    features = sorted({r["feature"] for r in many})
    long = lookup_table(train.sparkSession.createDataFrame(many, "org string, feature string"))
    means = reduce(DataFrame.union, [
        train.groupBy("org", F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")).agg(F.avg(QTY).alias("mean"))
        for c in features
    ]).where(F.col("value").isNotNull()).join(long, ["org", "feature"], "left_semi")
    ranked = positions_within_groups(means, ["org", "feature"], ["mean", "value"])
    ordered = ranked.select("org", "feature", "value", F.col("position").cast("int").alias("code"))
    return codes.join(long, ["org", "feature"], "left_anti").unionByName(ordered)


def category_cardinality(codes: DataFrame) -> DataFrame:
    """(org, feature, n_values)."""
    return codes.groupBy("org", "feature").agg(F.count(F.lit(1)).alias("n_values"))


def encode(rows: DataFrame, codes: DataFrame, cardinality: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Adds ``<f>_idx`` for every categorical feature: its training code, or the unseen
    code for values the plant's training rows did not have.

    Unit and level-2 category are attributes of the series, so all three text codes are
    looked up on the distinct series (one row each) and joined to the rows once, on the
    series key; the live-flag codes come from a per-plant table of two values.
    """
    card = cardinality.groupBy("org").pivot("feature", list(categorical)).agg(F.first("n_values"))
    card = lookup_table(card.select("org", *[F.col(c).alias(f"_n_{c}") for c in categorical]))
    text = [c for c in categorical if c != "is_live"]
    keys = rows.select("org", *text).distinct()
    for c in text:
        table = codes.filter(F.col("feature") == c).select(
            "org", F.col("value").alias(c), F.col("code").alias(f"_c_{c}")
        )
        keys = keys.join(table, ["org", c], "left")
    keys = keys.join(card, "org", "left")
    for c in text:
        keys = keys.withColumn(f"{c}_idx", F.coalesce(F.col(f"_c_{c}"), F.col(f"_n_{c}").cast("int"), F.lit(0)).cast("double"))
    series_codes = keys.select("org", *text, *[f"{c}_idx" for c in text])
    out = rows.join(series_codes, ["org", *text], "left")
    if "is_live" in categorical:
        live = codes.filter(F.col("feature") == "is_live").groupBy("org").agg(
            F.max(F.when(F.col("value") == "0", F.col("code"))).alias("_l0"),
            F.max(F.when(F.col("value") == "1", F.col("code"))).alias("_l1"),
        ).join(card.select("org", "_n_is_live"), "org", "right")
        out = out.join(lookup_table(live), "org", "left")
        code = F.when(F.col("is_live") == 1, F.col("_l1")).otherwise(F.col("_l0"))
        out = out.withColumn("is_live_idx", F.coalesce(code, F.col("_n_is_live").cast("int"), F.lit(0)).cast("double"))
        out = out.drop("_l0", "_l1", "_n_is_live")
    return out
