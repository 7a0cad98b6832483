"""Run settings: defaults, validation and overrides."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from enum import StrEnum
from typing import Any, Self

DEFAULT_SHELF_LIFE = 7.0


class InputFormat(StrEnum):
    """Storage format of the four inputs."""

    PARQUET = "parquet"
    CSV = "csv"
    LOAD = "load"


class OutlierMethod(StrEnum):
    """Method for computing outlier bounds on daily demand."""

    IQR = "iqr"
    ZSCORE = "zscore"


class CensoringMethod(StrEnum):
    """Method for handling censored demand on stockout days."""

    FLAG_ONLY = "flag_only"
    EXCLUDE = "exclude_censored"
    IMPUTE = "impute_rolling"


class PolicyMode(StrEnum):
    """How strongly shelf life limits the order quantity."""

    SERVICE_FIRST = "service_first"
    BALANCED = "balanced"
    WASTE_FIRST = "waste_first"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _require_one_of(value: str, choices: type[StrEnum]) -> None:
    _require(value in list(choices), f"{value!r} is not one of {', '.join(choices)}")


@dataclass(frozen=True)
class SourceSettings:
    """Settings for reading the inputs.

    Attributes:
        format: Raw Parquet tables, one CSV file per input (such as ``sales.csv``), or one load in
            the output directory of an ingestion job.
        load_id: The load to read when ``format`` is ``LOAD``.
        rejected_dir: Output directory for CSV records with more fields than their header. If
            empty, the cluster's shared directory is used.
        date_formats: Additional Spark datetime patterns for dates that match no built-in format.
        drop_repeats: Whether to deduplicate rows that are identical after cleaning.
    """

    format: InputFormat = InputFormat.PARQUET
    load_id: int = 1
    rejected_dir: str = ""
    date_formats: tuple[str, ...] = ()
    drop_repeats: bool = True

    def __post_init__(self) -> None:
        _require_one_of(self.format, InputFormat)


@dataclass(frozen=True)
class DemandSettings:
    """Settings for correcting daily demand before training."""

    remove_outliers: bool = True
    outlier_method: OutlierMethod = OutlierMethod.IQR
    outlier_factor: float = 1.5
    fill_missing_dates: bool = False
    censoring: bool = True
    censoring_method: CensoringMethod = CensoringMethod.FLAG_ONLY

    def __post_init__(self) -> None:
        _require_one_of(self.outlier_method, OutlierMethod)
        _require_one_of(self.censoring_method, CensoringMethod)
        _require(self.outlier_factor >= 0, "outlier_factor must not be negative")


@dataclass(frozen=True)
class FeatureSpec:
    """Lag offsets and rolling window sizes, both measured in rows of a series."""

    lags: tuple[int, ...] = (1, 2, 3)
    windows: tuple[int, ...] = (3, 6)

    def __post_init__(self) -> None:
        _require(
            1 in self.lags,
            "lags must include 1, the naive forecast a model is held against",
        )
        _require(
            min(self.lags) >= 1, "a lag below 1 would leak the value to be predicted"
        )
        _require(
            all(size >= 2 for size in self.windows), "a window needs at least 2 rows"
        )

    @property
    def warm_up(self) -> int:
        """Number of leading rows in a series that lack at least one feature."""
        min_stddev_rows = 2 if self.windows else 0
        return max(*self.lags, min_stddev_rows)

    @property
    def reach(self) -> int:
        """Maximum lookback of any feature, in rows."""
        return max((*self.lags, *self.windows))


@dataclass(frozen=True)
class ModelSettings:
    """Settings for training and evaluating the boosted-tree demand model.

    Attributes:
        training_tasks: Number of tasks for training sets of up to a million rows, provided each
            task gets 10,000 rows. It affects the fitted trees for those sets, but not for larger
            ones. The trees never depend on the cluster.
        concurrent_fits: Number of models a comparison fits concurrently. Each caches its own rows.
        block_rows: Approximate number of one site's rows that a task holds at once in a
            multi-site run. It does not affect the forecasts.
        calibration_bands: Number of bins, by forecast value, for the errors used to calibrate
            quantiles. Fewer are used if a bin would have under 200 rows.
        weekday_weeks: Weeks of history used for a reconciled category forecast.
    """

    train_fraction: float = 0.8
    trees: int = 100
    max_depth: int = 4
    min_rows_per_leaf: int = 2
    learning_rate: float = 0.1
    seed: int = 42
    retrain_interval_days: int = 7
    training_tasks: int = 8
    concurrent_fits: int = 4
    block_rows: int = 250_000
    calibration_bands: int = 20
    weekday_weeks: int = 4

    def __post_init__(self) -> None:
        _require(0 < self.train_fraction < 1, "train_fraction must lie between 0 and 1")
        _require(self.trees >= 1, "trees must be at least 1")
        _require(
            self.retrain_interval_days >= 1, "retrain_interval_days must be at least 1"
        )
        _require(
            1 <= self.block_rows <= 2**20, "block_rows must be from 1 to 1,048,576"
        )
        for name in (
            "training_tasks",
            "concurrent_fits",
            "calibration_bands",
            "weekday_weeks",
        ):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")


@dataclass(frozen=True)
class OrderPolicy:
    """Mode, order limits and pallet rounding. The minimum takes precedence over a lower maximum."""

    mode: PolicyMode = PolicyMode.BALANCED
    min_order_quantity: int = 1
    max_order_quantity: int = 1000
    round_to_pallet: bool = False
    pallet_size: int = 48

    def __post_init__(self) -> None:
        _require_one_of(self.mode, PolicyMode)


@dataclass(frozen=True)
class SafetyStock:
    """Safety stock settings: the standard deviation multiplier and the days of demand covered."""

    multiplier: float = 1.2
    days: float = 7.0

    def __post_init__(self) -> None:
        _require(
            min(self.multiplier, self.days) >= 0, "safety stock must not be negative"
        )


@dataclass(frozen=True)
class ReplaySettings:
    """Settings for backtesting an order policy on historical demand."""

    enabled: bool = True
    shelf_life_days: float = DEFAULT_SHELF_LIFE
    lead_time_days: int = 0
    initial_stock: float = 50.0


@dataclass(frozen=True)
class Settings:
    """Settings for all pipeline stages."""

    source: SourceSettings = SourceSettings()
    demand: DemandSettings = DemandSettings()
    features: FeatureSpec = FeatureSpec()
    model: ModelSettings = ModelSettings()
    policy: OrderPolicy = OrderPolicy()
    safety_stock: SafetyStock = SafetyStock()
    replay: ReplaySettings = ReplaySettings()

    def with_file(self, path: str) -> Self:
        """Return a copy with overrides from a TOML file that has one table per section."""
        with open(path, "rb") as file:
            return self.override(tomllib.load(file))

    def override(self, overrides: Mapping[str, Mapping[str, Any]]) -> Self:
        """Return a copy with overrides applied, such as ``{"policy": {"mode": "waste_first"}}``.

        Raises:
            ValueError: A key is unknown or a value is invalid. This prevents a typo from silently
                falling back to the default.
        """
        return _apply_override(self, overrides, "settings")


def _apply_override(current: Any, override: Any, key_path: str) -> Any:
    if is_dataclass(current):
        _require(isinstance(override, Mapping), f"{key_path} is a section, not a value")
        unknown_keys = set(override) - {field.name for field in fields(current)}
        _require(
            not unknown_keys, f"{key_path} has no {', '.join(sorted(unknown_keys))}"
        )
        values = {
            key: _apply_override(getattr(current, key), value, f"{key_path}.{key}")
            for key, value in override.items()
        }
        return replace(current, **values)
    if isinstance(current, StrEnum):
        _require_one_of(str(override).lower(), type(current))
        return type(current)(override.lower())
    accepted_types = {float: (float, int), tuple: (tuple, list)}.get(
        type(current), (type(current),)
    )
    _require(
        type(override) in accepted_types,
        f"{key_path} takes {accepted_types[-1].__name__}, not {override!r}",
    )
    return type(current)(override)


DEFAULTS = Settings()
