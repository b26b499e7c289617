"""Parameters of the demand-forecasting workload.

One frozen object carries every constant the preparation, training and forecasting
steps share, so a run is described by a single value that can be logged and reused.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The nine data columns of an order line, in file order. Two lines are the same line
# when they agree on all nine; file metadata (source file, load time) takes no part.
DATA_COLUMNS = (
    "org",
    "item_code",
    "collection_date",
    "recommended_total_qty",
    "category_name",
    "description",
    "uom",
    "run_period",
    "run_no",
)

# Metadata columns added when lines are loaded.
LOAD_COLUMNS = ("source_file", "ingested_at")

QTY = "recommended_total_qty"
TS = "collection_date"
SERIES_KEY = ("org", "item_code")

# Numeric model features, in the order the scaler statistics are reported.
NUMERIC_FEATURES = (
    "lag_1",
    "lag_2",
    "lag_4",
    "lag_8",
    "rolling_avg_2",
    "rolling_avg_4",
    "rolling_avg_8",
    "rolling_pct_change_2",
    "rolling_pct_change_4",
    "rolling_pct_change_8",
    "week_cos",
    "week_number",
    "week_sin",
)

# Categorical model features; each is dictionary-encoded per plant.
CATEGORICAL_FEATURES = ("uom", "item_code", "cn_2", "is_live")

# Feature columns that reach the model: every feature-table column except the plant
# and the label, in name order.
MODEL_FEATURES = tuple(sorted(NUMERIC_FEATURES + CATEGORICAL_FEATURES))


@dataclass(frozen=True)
class ForecastConfig:
    """Workload constants.

    active_months / min_recent_lines: a series must have at least that many positive lines
    in the last ``active_months`` calendar months before the anchor.
    frequent_months / min_frequent_lines: and at least ``min_frequent_lines`` positive lines
    in the last ``frequent_months`` months.
    horizon: number of future weeks padded onto every series and forecast recursively.
    lags / rolling_windows: history offsets used as features.
    season_period: length in weeks of the yearly cycle for the sine and cosine features.
    causal: when True (the default), rolling means, percentage changes and the live flag
    only look at weeks before the scored week; when False they include the scored week
    and the rolling-mean warm-up rows take the previous item's last value, which is the
    historical behaviour of the pipeline.
    train_window: keep only the latest ``train_window`` observed weeks for training.
    min_bins / max_bins: how finely the trees may cut a feature.
    max_categories: a categorical feature with more values than this at a plant is cut in order
    of the values' mean demand, not into any two sets of values.
    """

    active_months: int = 3
    min_recent_lines: int = 1
    frequent_months: int = 12
    min_frequent_lines: int = 10
    horizon: int = 4
    lags: tuple[int, ...] = (1, 2, 4, 8)
    rolling_windows: tuple[int, ...] = (2, 4, 8)
    season_period: int = 52
    causal: bool = True
    train_window: int | None = None
    # Boosted-tree settings of the per-plant model.
    max_iter: int = 1000
    step_size: float = 0.1
    max_depth: int = 6
    seed: int = 43
    min_bins: int = 32
    max_bins: int = 4096
    max_categories: int = 512
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1")
        if not self.lags or min(self.lags) < 1:
            raise ValueError("lags must be positive")
        if not self.rolling_windows or min(self.rolling_windows) < 1:
            raise ValueError("rolling windows must be positive")

    @property
    def history_weeks(self) -> int:
        """Weeks of history a feature row reads back from the scored week."""
        return max(max(self.lags), max(self.rolling_windows) + 1)

    def with_(self, **changes) -> "ForecastConfig":
        values = {f: getattr(self, f) for f in self.__dataclass_fields__}
        values.update(changes)
        return ForecastConfig(**values)


DEFAULT = ForecastConfig()
# The historical feature definitions (features read the scored week).
HISTORICAL = ForecastConfig(causal=False)
