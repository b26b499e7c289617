"""Model features of the weekly grid.

All features are written once, in terms of an accessor ``q(k)``: the series' quantity
k weeks before the current row (null before week 1). On the long grid ``q(k)`` is a
``lag`` over a window partitioned by series; the recursive forecast supplies the same
accessor over a per-series history array, so training and scoring share one definition.

Two definitions exist. The causal one (default) lets rolling means, percentage changes
and the live flag see only weeks before the current one. The historical one reads the
current week too (then from week 2, quantity = 2 x rolling_avg_2 - lag_1), and its
rolling-mean warm-up rows take the previous item's last value within the plant.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT, QTY, ForecastConfig
from demandcast.functions import pct_change
from demandcast.operators.series import explode_grid

FEATURE_TABLE_COLUMNS = (
    "org",
    "item_code",
    "week_number",
    QTY,
    "uom",
    "cn_2",
)


def lag_names(config: ForecastConfig) -> list[str]:
    return [f"lag_{k}" for k in config.lags]


def rolling_names(config: ForecastConfig) -> list[str]:
    return [f"rolling_avg_{n}" for n in config.rolling_windows]


def pct_names(config: ForecastConfig) -> list[str]:
    return [f"rolling_pct_change_{n}" for n in config.rolling_windows]


def feature_names(config: ForecastConfig) -> list[str]:
    return lag_names(config) + rolling_names(config) + pct_names(config) + ["week_sin", "week_cos", "is_live"]


def _mean(cols: list[Column], n: int) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total / float(n)


def feature_exprs(
    q: Callable[[int], Column],
    week: Column,
    live_through: Column,
    live_before: Column,
    config: ForecastConfig = DEFAULT,
    warmup_fill: Callable[[int], Column] | None = None,
) -> dict[str, Column]:
    """Feature expressions for the row at ``week``, by feature name.

    q(k): quantity k weeks earlier (k = 0 is the row itself), null before week 1.
    live_through / live_before: 1 when the series had a non-zero week up to and
    including / strictly before this week, else 0.
    warmup_fill(n): historical definition only, the value of rolling_avg_n on warm-up
    rows (weeks before n).
    """
    out = {f"lag_{k}": F.coalesce(q(k), F.lit(0.0)) for k in config.lags}
    for n in config.rolling_windows:
        if config.causal:
            value = F.when(week > n, _mean([q(k) for k in range(1, n + 1)], n)).otherwise(F.lit(0.0))
        else:
            fill = warmup_fill(n) if warmup_fill is not None else F.lit(0.0)
            value = F.when(week >= n, _mean([q(k) for k in range(0, n)], n)).otherwise(fill)
        out[f"rolling_avg_{n}"] = value
    for n in config.rolling_windows:
        if config.causal:
            value = pct_change(q(1), q(n + 1), week - 1 - n >= 1)
        else:
            value = pct_change(q(0), q(n), week - n >= 1)
        out[f"rolling_pct_change_{n}"] = value
    angle = F.lit(2 * math.pi) * week / F.lit(float(config.season_period))
    out["week_sin"] = F.sin(angle)
    out["week_cos"] = F.cos(angle)
    out["is_live"] = (live_before if config.causal else live_through).cast("int")
    return out


def feature_columns(
    q: Callable[[int], Column],
    week: Column,
    live_through: Column,
    live_before: Column,
    config: ForecastConfig = DEFAULT,
    warmup_fill: Callable[[int], Column] | None = None,
) -> list[Column]:
    """``feature_exprs`` as named columns, in feature-table order."""
    exprs = feature_exprs(q, week, live_through, live_before, config, warmup_fill)
    return [c.alias(name) for name, c in exprs.items()]


def series_window() -> Window:
    return Window.partitionBy("org", "item_code").orderBy("week_number")


def fill_names(config: ForecastConfig) -> list[str]:
    """Columns of warm-up values; only the historical definition has them."""
    return [] if config.causal else [f"fill_{n}" for n in config.rolling_windows]


def feature_table(series: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """All features of every grid week, from one row per series (see ``weekly_series``).

    Warm-up values join the series before their weeks are unfolded, so that only one row
    per series is moved."""
    if not config.causal:
        series = series.join(rolling_warmup_fills(series, config), ["org", "item_code"], "left")
    return add_features(explode_grid(series, config, fill_names(config)), config)


def add_features(grid: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Feature table over a gap-free grid (weeks 1..W+horizon per series).

    The grid must carry ``org``, ``item_code``, ``week_number``, the quantity, ``uom`` and
    ``cn_2``. In the historical definition, columns ``fill_<n>`` supply the rolling-mean
    warm-up values (see ``rolling_warmup_fills``); without them these are 0.0.
    All window expressions share one partitioning and ordering, hence one sort.
    """
    w = series_window()
    qty = F.col(QTY)
    nonzero = (qty != 0).cast("int")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("org", "item_code")

    def q(k: int) -> Column:
        return qty if k == 0 else F.lag(qty, k).over(w)

    # A series without any non-zero week counts as live throughout.
    never = F.max(nonzero).over(whole) == 0
    live_through = F.when(never, F.lit(1)).otherwise(F.max(nonzero).over(running))
    live_before = F.coalesce(F.max(nonzero).over(before), F.lit(0))

    def fill(n: int) -> Column:
        return F.coalesce(F.col(f"fill_{n}"), F.lit(0.0)) if f"fill_{n}" in grid.columns else F.lit(0.0)

    week = F.col("week_number")
    cols = feature_columns(q, week, live_through, live_before, config, fill)
    return grid.select(*[F.col(c) for c in FEATURE_TABLE_COLUMNS], *cols)


def rolling_warmup_fills(series: DataFrame, config: ForecastConfig = DEFAULT) -> DataFrame:
    """Historical warm-up values: for each series, rolling_avg_n at the previous item's
    (code-point order within the plant) last grid week, or 0.0 for the plant's first item
    and when the plant has fewer than n grid weeks.

    ``series`` carries ``weeks`` (map), ``last_week``. The previous item is found with a
    distributed rank (see ``ordered.previous_in_group``), not a window over the plant.
    """
    from demandcast.operators.ordered import previous_in_group

    last = F.col("last_week") + config.horizon
    values = []
    for n in config.rolling_windows:
        # Summed from the last week backwards, the order the grid features use.
        weeks = F.sequence(last, last - (n - 1), F.lit(-1))
        total = F.aggregate(
            weeks,
            F.lit(0.0),
            lambda acc, wk: acc + F.coalesce(F.try_element_at(F.col("weeks"), wk), F.lit(0.0)),
        )
        values.append(F.when(last >= n, total / float(n)).otherwise(F.lit(0.0)).alias(f"last_{n}"))
    table = series.select("org", "item_code", *values)
    prev = previous_in_group(table, ["org"], ["item_code"], [f"last_{n}" for n in config.rolling_windows])
    return prev.select(
        "org",
        "item_code",
        *[F.coalesce(F.col(f"prev_last_{n}"), F.lit(0.0)).alias(f"fill_{n}") for n in config.rolling_windows],
    )
