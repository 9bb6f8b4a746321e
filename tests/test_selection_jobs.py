"""Comparison, tuning and selection jobs: output completeness, best trials and model quality."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.plans.credit import comparison
from tablewright.plans.lending.assessment import regressor_cross_validation
from tests.support import roc_auc, load


def assert_first_max_marked_best(trials):
    assert list(trials.index[trials["best"]]) == [trials["mean_score"].idxmax()]


def test_classifier_scores_match_written_predictions(
    spark, rough_medium_data, tmp_path
):
    scores_df = comparison.classifier_cross_validation(
        spark, rough_medium_data, tmp_path, folds=2
    )
    scores = scores_df.toPandas()
    auc_scores = scores[scores["metric"] == "roc_auc"].set_index(["model", "fold"])
    assert len(scores) == 6 * 2 * 9
    assert set(auc_scores.loc["majority", "score"]) == {0.5}
    assert (auc_scores.drop("majority")["mean_score"] > 0.65).all()
    for key, predictions in pd.read_parquet(tmp_path / "held_out_predictions").groupby(
        ["model", "fold"]
    ):
        expected = roc_auc(predictions["label"], predictions["probabilities"].str[1])
        assert auc_scores.loc[key, "score"] == pytest.approx(expected)
    unlabelled_count = load(rough_medium_data, "applications")["target"].isna().sum()
    assert (
        len(pd.read_parquet(tmp_path / "unlabelled_predictions"))
        == 6 * unlabelled_count
    )


def test_every_regressor_beats_mean_baseline(spark, rough_data):
    scores = regressor_cross_validation(spark, rough_data, folds=2).toPandas()
    mean_scores = scores.pivot_table("score", "model", "metric")
    np.testing.assert_allclose(
        scores.pivot_table("mean_score", "model", "metric"), mean_scores, atol=1e-12
    )
    assert mean_scores.loc["mean", "r2"] <= 0
    assert mean_scores["mae"].idxmax() == "mean"
    assert mean_scores.loc["ridge", "mae"] == pytest.approx(
        mean_scores.loc["linear", "mae"], rel=0.01
    )
