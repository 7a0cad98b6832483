"""Derive demand quantiles from a point forecast and its calibration residuals."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.settings import ModelSettings

DEFAULT_QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

_MIN_ROWS_PER_BAND = 200
_RANK_ERROR = 0.001


def with_quantiles(
    predictions: DataFrame,
    calibration: DataFrame,
    levels: Mapping[str, float] = DEFAULT_QUANTILE_LEVELS,
    max_bands: int = ModelSettings.calibration_bands,
) -> DataFrame:
    """Add one column per quantile level, based on ``predicted_demand``.

    Residuals are skewed and grow with the forecast, so the ``calibration`` rows, which also need
    the actual ``demand``, are binned into bands of similar forecasts. Each quantile is the forecast
    plus the corresponding residual quantile of its band. This prevents quantile crossing.
    """
    predicted = F.col("predicted_demand")
    num_bands = min(math.ceil(calibration.count() / _MIN_ROWS_PER_BAND), max_bands)
    probabilities = [index / num_bands for index in range(num_bands)]
    edges = sorted(
        set(calibration.approxQuantile("predicted_demand", probabilities, _RANK_ERROR))
    )
    # Each lower edge is an observed value, so no band is empty. The first band is unbounded below.
    band = sum(((predicted >= edge).cast("int") for edge in edges[1:]), F.lit(0))

    offsets = F.percentile_approx(F.col("demand") - predicted, list(levels.values()))
    band_offsets = calibration.groupBy(band.alias("band")).agg(offsets).collect()
    offset_table = F.lit([values for _, values in sorted(band_offsets)]).cast(
        "array<array<double>>"
    )
    return predictions.withColumns(
        {
            name: predicted + F.get(offset_table, band)[index]
            for index, name in enumerate(levels)
        }
    )
