"""Tests for histogram-based random forests, checked against Spark ML trees on the same samples."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tablewright.functions import random
from tablewright.ml import decision_trees, learners
from tablewright.ml.histograms import BinnedRows
from tablewright.ml.learners import Forest, Tree
from tablewright.ml.stages import FeatureSubset
from tablewright.ml.training import load_model, save_model
from tablewright.sources.outputs import OutputFolder
from tests.test_histograms import make_training_set


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(learners, "_LEAST_ROWS_BINNED_ONCE", 0)
    monkeypatch.setattr(learners, "RandomForestClassifier", None)
    monkeypatch.setattr(learners, "RandomForestRegressor", None)


def answers(stages, training):
    prediction_expr = "predicted" if training.is_regression else "probabilities[1]"
    rows = (
        PipelineModel(stages)
        .transform(training.rows)
        .selectExpr("draw", prediction_expr)
        .collect()
    )
    return np.array(sorted(rows))[:, 1]


@pytest.mark.parametrize("target", ["amount", "flag"])
def test_forest_matches_mean_of_trees_fit_on_bootstrap_samples(
    spark, monkeypatch, target
):
    monkeypatch.setattr(decision_trees, "_BINS_PER_PASS", 1, raising=False)
    training = make_training_set(spark, 1_500, target, 0)
    tree_predictions = []
    actual = answers(Forest(2, 60, 3, "all", min_split=400).fit(training), training)
    draws = training.rows.select("draw").toPandas()
    for tree_index in range(2):
        resampled = draws.loc[
            draws.index.repeat(random.bootstrap_counts(draws.draw.values, tree_index))
        ]
        sample_df = training.rows.join(spark.createDataFrame(resampled), "draw")
        tree_predictions.append(
            answers(Tree(60, 400, 3).fit(replace(training, rows=sample_df)), training)
        )
    np.testing.assert_allclose(actual, np.mean(tree_predictions, axis=0), atol=1e-12)


def test_duplicate_binned_rows_are_merged_and_reloaded_forest_matches(
    spark, monkeypatch, tmp_path
):
    full_set = make_training_set(spark, 6_000, "flag", 0)
    output = OutputFolder(spark, tmp_path)
    row_counts = []
    training = replace(
        full_set, rows=FeatureSubset(places=[1, 2]).transform(full_set.rows), width=2
    )

    def record_row_count(binned_rows):
        row_counts.append(
            binned_rows._blocks.map(lambda block: block[0].shape[1]).sum()
        )

    monkeypatch.setattr(BinnedRows, "close", record_row_count)
    stages = Forest(trees=20, max_depth=3).fit(training)
    save_model(PipelineModel(stages), output, "forest")
    probabilities = answers(load_model(output, "forest").stages, training)
    np.testing.assert_array_equal(probabilities, answers(stages, training))
    assert row_counts[0] < 200
    assert (
        np.abs(probabilities - answers(Tree(5, 2, 3).fit(training), training)).mean()
        < 0.05
    )


@pytest.mark.parametrize("copies", [2, 7, 1_000])
def test_weighted_bootstrap_counts_have_poisson_moments_and_are_uncorrelated(copies):
    draws = np.random.default_rng(0).random(100_000)
    first, second = (
        random.weighted_bootstrap_counts(draws, np.full(100_000, copies), i)
        for i in (0, 1)
    )
    assert first.mean() == pytest.approx(copies, rel=0.01)
    assert first.var() == pytest.approx(copies, rel=0.03)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


@pytest.mark.parametrize("mean", [0.1, 1.0, 2.0, 2.5])
def test_poisson_counts_match_inverse_cdf(mean):
    draws = np.append(np.random.default_rng(0).random(100_000), [0, 1 - 1e-9])
    pmf = np.exp(-mean) * np.cumprod([1, *(mean / np.arange(1, 40))])
    expected = np.searchsorted(pmf.cumsum(), draws, side="right")
    np.testing.assert_array_equal(random.poisson_counts(draws, mean), expected)
