"""Each site gets the same model at any block size, and the one that plain boosting finds."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pandas as pd

from larder.operators import site_models
from larder.operators.site_models import GroupModels
from larder.settings import ModelSettings
from larder.storage.scratch import materialize
from tests.support import day, rows

FEATURES = ["x0", "x1", "x2"]
SMALL_MODEL_SETTINGS = ModelSettings(trees=3, max_depth=2, learning_rate=0.5)


def site(load_id: int, features: np.ndarray, demand: np.ndarray) -> pd.DataFrame:
    keys = {
        "load_id": load_id,
        "store_id": "S",
        "sku": range(len(demand)),
        "date": day(1),
    }
    return pd.DataFrame(
        {**keys, **dict(zip(FEATURES, features.T, strict=True)), "demand": demand}
    )


def make_varied_site(load_id: int, count: int) -> pd.DataFrame:
    draw = np.random.default_rng(load_id)
    features = np.column_stack(
        [draw.gamma(2, 5, (count, 2)), draw.integers(0, 7, count)]
    )
    demand = features[:, 0] * np.where(features[:, 2] >= 5, 3, 1) + draw.normal(
        0, 4, count
    )
    return site(load_id, features, demand * 100.0**load_id)


def forecasts(train, settings: ModelSettings, scored=None) -> list[float]:
    models = GroupModels.fit(train, ["load_id"], FEATURES, settings)
    predicted = rows(
        models.predict(scored or train), "load_id", "sku", "predicted_demand"
    )
    return [value for *_, value in predicted]


def reference_boosting(own: pd.DataFrame, settings: ModelSettings) -> np.ndarray:
    """Try every quantile of every feature at every node, on the rows themselves."""
    features = own[FEATURES].to_numpy()
    demand = own["demand"].to_numpy()
    edges = np.quantile(features, np.arange(1, 32) / 32, axis=0, method="lower")

    def grow(at: np.ndarray, residuals: np.ndarray, depth: int) -> None:
        cuts = (
            features[at, column] <= edge
            for column in range(3)
            for edge in edges[:, column]
        )
        sides = [
            (at[left], at[~left]) for left in cuts if 2 <= left.sum() <= len(at) - 2
        ]
        if not (depth and sides):
            predicted[at] += settings.learning_rate * residuals[at].mean()
            return
        errors = [
            sum(residuals[side].var() * len(side) for side in both) for both in sides
        ]
        for side in sides[np.argmin(errors)]:
            grow(side, residuals, depth - 1)

    predicted = np.full(len(demand), demand.mean())
    for _ in range(settings.trees):
        grow(np.arange(len(demand)), demand - predicted, settings.max_depth)
    return predicted


def test_no_block_size_or_partitioning_changes_a_forecast(spark):
    sites = [
        make_varied_site(1, 40),
        make_varied_site(2, 3000),
        make_varied_site(3, 300),
    ]
    train = materialize(spark.createDataFrame(pd.concat(sites)))
    whole = forecasts(train.coalesce(1), SMALL_MODEL_SETTINGS)
    plain = np.concatenate(
        [reference_boosting(own, SMALL_MODEL_SETTINGS) for own in sites]
    )
    np.testing.assert_allclose(whole, plain, rtol=1e-6)

    summed = mock.Mock(wraps=site_models._best_splits)
    with mock.patch.multiple(site_models, _best_splits=summed, _TREES_PER_REWRITE=2):
        assert (
            forecasts(
                train.repartition(7), replace(SMALL_MODEL_SETTINGS, block_rows=128)
            )
            == whole
        )
    # One round per level serves all the sites that span blocks.
    assert (
        summed.call_count
        == 1 + SMALL_MODEL_SETTINGS.trees * SMALL_MODEL_SETTINGS.max_depth
    )


def test_models_of_different_shapes_predict_from_one_table(spark):
    sites = [spark.createDataFrame(make_varied_site(load_id, 60)) for load_id in (1, 2)]
    shapes = [SMALL_MODEL_SETTINGS, replace(SMALL_MODEL_SETTINGS, trees=2, max_depth=3)]
    one, other = (
        GroupModels.fit(own, ["load_id"], FEATURES, shape)
        for own, shape in zip(sites, shapes, strict=True)
    )
    mixed = replace(one, table=one.table.union(other.table))
    apart = rows(one.predict(sites[0])) + rows(other.predict(sites[1]))
    assert rows(mixed.predict(sites[0].union(sites[1]))) == apart


def test_boosting_learns_an_interaction_that_holds_on_later_rows(spark):
    features = np.random.default_rng(0).integers(0, 7, (1000, 3)).astype(float)
    demand = features[:, 0] * np.where(features[:, 1] >= 5, 3, 1)
    every = spark.createDataFrame(site(1, features, demand))
    predicted = forecasts(
        every.where("sku < 800"), ModelSettings(), every.where("sku >= 800")
    )
    np.testing.assert_allclose(predicted, demand[800:], atol=0.05)


def test_leaves_keep_their_least_size_and_sites_without_train_rows_get_nothing(spark):
    features = np.arange(5.0)[:, None] * [1, 0, 0]
    demands = {1: [0.0, 0, 0, 10, 0], 2: [0.0] * 5, 3: [1.0] * 5}
    every = spark.createDataFrame(
        pd.concat(site(at, features, own) for at, own in demands.items())
    )
    settings = ModelSettings(trees=1, max_depth=3, learning_rate=1)
    predicted = forecasts(every.where("sku < 4 AND load_id < 3"), settings, every)
    assert predicted == [0, 0, 5, 5, 5] + [0] * 5
