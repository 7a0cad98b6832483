"""Model features of a demand series. Lags and windows count rows, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.calendar import CALENDAR_FEATURES, calendar_features
from larder.operators.demand import last_date, series_window
from larder.operators.keyed import lookup, lookup_by_group, top_rows
from larder.operators.ranking import with_row_index, with_running_totals
from larder.schemas import SERIES_KEYS
from larder.settings import FeatureSpec

# Lags and windows that follow the weekly rhythm of gap-free demand.
WEEKLY_SPEC = FeatureSpec(lags=(1, 7, 14), windows=(7, 14))

# The code of a SKU that did not exist when the codes were assigned.
UNSEEN_SKU_CODE = -1

_RECENT_MEAN_WINDOW = 6


def history_columns(spec: FeatureSpec) -> list[str]:
    """The names of the lags and rolling figures."""
    lags = [f"lag_{lag}" for lag in spec.lags]
    rolling = [
        f"rolling_{figure}_{size}"
        for size in spec.windows
        for figure in ("mean", "std")
    ]
    return [*lags, *rolling]


def feature_columns(spec: FeatureSpec) -> list[str]:
    """The names of the model's features, in the order it takes them."""
    return ["sku_code", *history_columns(spec), *CALENDAR_FEATURES]


def longest_mean_column(spec: FeatureSpec) -> str:
    """The feature that best serves as a simple forecast: the longest rolling mean, if any."""
    return f"rolling_mean_{max(spec.windows)}" if spec.windows else "lag_1"


def _build_history_features(
    spec: FeatureSpec, rows_ahead: int, by: Sequence[str] = ()
) -> dict[str, Column]:
    """Lags and rolling figures for the row that lies ``rows_ahead`` after the current one."""
    window = series_window(by)
    features = {
        f"lag_{lag}": F.lag("demand", lag - rows_ahead).over(window)
        for lag in spec.lags
    }
    for size in spec.windows:
        preceding = window.rowsBetween(rows_ahead - size, rows_ahead - 1)
        features[f"rolling_mean_{size}"] = F.avg("demand").over(preceding)
        features[f"rolling_std_{size}"] = F.stddev_samp("demand").over(preceding)
    return features


def with_history_features(demand: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add lags, rolling means and sample deviations, all of earlier rows of the series only."""
    return demand.withColumns(_build_history_features(spec, rows_ahead=0))


def with_calendar_features(rows: DataFrame) -> DataFrame:
    """Add the calendar features of each row's date."""
    return rows.withColumns(calendar_features(F.col("date")))


def build_complete_features(
    demand: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> DataFrame:
    """History and calendar features of the rows that have enough history for all of them.

    The rows are picked by position and not by testing for nulls, so a query that does not select
    a feature does not compute it.
    """
    return with_all_features(demand, spec, by).filter("is_complete").drop("is_complete")


def with_all_features(
    demand: DataFrame, spec: FeatureSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Add history and calendar features, and whether a row has history enough: ``is_complete``."""
    is_complete = F.row_number().over(series_window(by)) > spec.warm_up
    features = _build_history_features(spec, rows_ahead=0, by=by)
    return with_calendar_features(
        demand.withColumns({**features, "is_complete": is_complete})
    )


def with_is_latest(rows: DataFrame) -> DataFrame:
    """Add whether a row ``is_latest`` in its series. This shares the features' shuffle and sort."""
    return rows.withColumn("is_latest", F.lead("date").over(series_window()).isNull())


def get_latest_rows(
    rows: DataFrame, count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """The last ``count`` rows of each series by date."""
    return top_rows(rows, [*by, *SERIES_KEYS], [F.desc("date")], count)


def build_next_history_features(demand: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Per series, its ``last_date`` and the lags and rolling figures its next row will have."""
    is_last = F.lead("date").over(series_window()).isNull()
    features = _build_history_features(spec, rows_ahead=1)
    return (
        get_latest_rows(demand, spec.reach)
        .withColumns({**features, "_is_last": is_last})
        .filter("_is_last")
        .select(*SERIES_KEYS, F.col("date").alias("last_date"), *features)
    )


def build_next_day_features(demand: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Features for the day after the table's last date, for each series with enough history."""
    complete = build_next_history_features(demand, spec).drop("last_date").dropna()
    return with_calendar_features(
        complete.withColumn("date", F.date_add(last_date(demand), 1))
    )


def sku_codes(demand: DataFrame) -> DataFrame:
    """Number the distinct SKUs from 0 in code point order."""
    numbered = with_row_index(demand.select("sku").distinct(), ["sku"], "sku_code")
    return numbered.withColumn("sku_code", F.col("sku_code").cast("int"))


def build_sku_codes_by_group(demand: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`sku_codes` that start from 0 in each group, such as the assortment of one site."""
    numbered = with_running_totals(demand.select(*by, "sku").distinct(), by, ["sku"])
    return numbered.select(*by, "sku", F.col("before").cast("int").alias("sku_code"))


def with_recent_mean(demand: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the ``recent_mean`` of each row and the five before it, to hold a forecast against.

    It includes the row's own demand, and so is no feature, but it shares the features' shuffle.
    """
    recent = series_window(by).rowsBetween(1 - _RECENT_MEAN_WINDOW, 0)
    return demand.withColumn("recent_mean", F.avg("demand").over(recent))


def with_sku_code(
    rows: DataFrame,
    codes: DataFrame,
    by: Sequence[str] = (),
    series: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``sku_code``.

    Rows that are sorted by series already stay where they are, if given the table of ``series``.
    """
    keys = [*by, "sku"]
    unseen = {"sku_code": UNSEEN_SKU_CODE}
    if series is None:
        return lookup(rows, codes, keys, unseen)
    return lookup_by_group(rows, series, codes, keys, unseen)
