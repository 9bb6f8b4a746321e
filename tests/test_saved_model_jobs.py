"""Tests for training from stored tables only, and for scoring, explanation and challenger jobs."""

import json

import numpy as np
import pandas as pd
import pytest

from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_model
from tablewright.plans.lending import saved_models
from tests.support import read_report

MISSING_DATA_DIR = "/no/such/folder"


@pytest.mark.parametrize("name", saved_models.CLASSIFIER_TASKS)
def test_knn_vote_uses_nearest_neighbours_across_all_blocks(spark, name):
    # Generate enough synthetic points to fill several blocks.
    rng = np.random.default_rng(0)
    feature_columns = ["x", "y", "z"]
    points = rng.normal(size=(3_200, 3))
    labels = rng.integers(0, 2, 3_200)
    pdf = pd.DataFrame(points, columns=feature_columns).assign(flag=labels)
    df = spark.createDataFrame(pdf.reset_index())
    task = Task(
        ("index",), "flag", FeatureRoles(numeric=tuple(feature_columns)), (0, 1)
    )
    knn_learner = saved_models.VOTING_LEARNERS[name]["neighbours"]
    model = fit_model(df.where("index >= 200"), task, knn_learner, scaled=False)
    predictions_df = model.transform(df.where("index < 200")).selectExpr(
        "index", "probabilities[1]"
    )

    neighbour_indices = np.linalg.norm(
        points[:200, None] - points[200:], axis=2
    ).argsort(axis=1)[:, :25]
    probabilities = [probability for _, probability in sorted(predictions_df.collect())]
    np.testing.assert_allclose(
        probabilities, labels[200:][neighbour_indices].mean(axis=1)
    )


def assert_reports_match_choices(choices, report_dir, name):
    elimination_path = read_report(report_dir, f"{name}_elimination").sort_values(
        "feature_count"
    )
    threshold_sweep = (
        read_report(report_dir, f"{name}_thresholds")
        .set_index("threshold_pct")
        .sort_index()
    )
    trials = read_report(report_dir, f"{name}_trials")
    assert list(elimination_path.feature_count[:3]) == [1, 2, 3]
    assert choices.threshold == threshold_sweep.f1_score.idxmax() / 100
    assert trials.best[trials.mean_score.idxmax()]
    return elimination_path, trials.settings[trials.best].item()
