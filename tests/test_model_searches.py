"""Tests for per-fold training statistics, boosting with early stopping and KNN grid search."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewright.ml.preparation import FeatureRoles, compute_training_statistics
from tablewright.ml.training import load_model
from tablewright.ml.trees import get_tree_stage
from tablewright.plans.credit.comparison import CORE_FEATURES
from tablewright.plans.credit.learning_curve import boosting_learning_curve
from tablewright.plans.credit.neighbour_search import knn_search
from tablewright.sources.outputs import OutputFolder
from tests.support import load, balanced_accuracy


@pytest.mark.usefixtures("many_partitions")
def test_statistics_for_overlapping_training_sets_match_pandas(spark):
    df = spark.range(500).selectExpr(
        "id % 3 AS fold",
        "IF(id % 7 = 0, NULL, sin(id) + fold) AS x",
        "string(id % 11 % 4) AS kind",
    )
    roles = FeatureRoles(("x",), categorical=("kind",))
    pdf = df.toPandas()
    fold_statistics = compute_training_statistics(
        df, roles, [F.col("fold") != fold for fold in range(4)]
    )
    for fold, statistics in enumerate(fold_statistics):
        train = pdf[pdf.fold != fold]
        moments = statistics.moments["x"]
        actual = (moments.rows, moments.mean, moments.variance, statistics.medians["x"])
        assert actual == pytest.approx(
            (len(train), train.x.mean(), train.x.var(ddof=0), train.x.median())
        )
        assert statistics.levels["kind"] == train.kind.value_counts().to_dict()


def test_boosting_runs_stop_early_and_save_best_iteration(spark, small_data, tmp_path):
    curves = boosting_learning_curve(
        spark, small_data, tmp_path, 3, max_depth=1
    ).toPandas()
    runs = curves.set_index("tree_count").groupby(["row_pct", "feature_pct"])
    assert len(runs) == 4
    for (row_pct, feature_pct), run in runs:
        best_iter = run.holdout_loss.idxmin()
        assert list(run.index) == list(range(1, best_iter + 4)) and list(
            run.index[run.best]
        ) == [best_iter]
        assert run.train_loss.iloc[-1] < run.train_loss.iloc[0]
        name = f"boosted_rows_{row_pct}_features_{feature_pct}"
        assert (
            len(
                get_tree_stage(load_model(OutputFolder(spark, tmp_path), name))["trees"]
            )
            == best_iter
        )


def test_knn_search_scores_match_brute_force(spark, rough_data):
    pdf = (
        load(rough_data, "applications")
        .dropna(subset="target")
        .sort_values("sk_id_curr")
    )
    by_target = pdf.groupby("target").target
    folds = 5 * by_target.cumcount() // by_target.transform("size")
    actual = (
        knn_search(spark, rough_data).toPandas().set_index(["k", "weighting", "metric"])
    )
    scores = {params: [] for params in actual.index}
    for fold in range(5):
        features = pdf[list(CORE_FEATURES)]
        features = features.fillna(features[folds != fold].median())
        points = (features / features[folds != fold].std(ddof=0)).to_numpy()
        diffs = points[folds == fold, None] - points[folds != fold]
        y_true = pdf.target[folds == fold]
        for metric, norm_order in (("euclidean", 2), ("manhattan", 1)):
            distances = np.linalg.norm(diffs, norm_order, axis=2).round(9)
            nearest = distances.argsort(axis=1, kind="stable")[:, :21]
            labels = pdf.target[folds != fold].to_numpy()[nearest]
            inverse_distances = 1 / np.maximum(
                np.take_along_axis(distances, nearest, 1), 1e-30
            )
            for weighting, weights in (
                ("uniform", np.ones_like(labels)),
                ("distance", inverse_distances),
            ):
                probabilities = (labels * weights).cumsum(axis=1) / weights.cumsum(
                    axis=1
                )
                for k, y_prob in enumerate(probabilities.T, start=1):
                    scores[k, weighting, metric].append(
                        balanced_accuracy(y_true, y_prob.round(9) > 0.5)
                    )
    np.testing.assert_allclose(
        actual.mean_score, np.mean(list(scores.values()), axis=1)
    )
    np.testing.assert_allclose(
        actual.std_score, np.std(list(scores.values()), axis=1), atol=1e-12
    )
    assert len(actual) == 84 and list(actual.index[actual.best]) == [
        actual.mean_score.idxmax()
    ]
