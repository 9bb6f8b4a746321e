"""Tests for ridge regression on high-cardinality features, checked against exact solutions."""

import numpy as np
import pandas as pd

from tablewright import runtime
from tablewright.ml.many_levels import fit_ridge_with_levels
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.operators import sparse_ridge
from tablewright.plans.lending.job_titles import (
    WEIGHTED_TEXT_COLUMNS,
    job_title_rate_model,
)
from tablewright.plans.lending.preparation import MATRIX_ROLES
from tests.support import load, read_report


def test_predicted_rates_match_closed_form_solution(spark, rough_data, tmp_path):
    loans = load(rough_data, "accepted_loans").dropna(subset=["loan_amnt", "int_rate"])
    for name, levels in MATRIX_ROLES.ordered.items():
        loans = loans[loans[name].isna() | loans[name].isin(levels)]
    train_mask = loans.issue_d.str[-4:] != "2023"
    features = []
    unseen_counts = 0
    for name in MATRIX_ROLES.numeric:
        values = loans[name].fillna(loans[name][train_mask].median())
        features.append(
            (values - values[train_mask].mean()) / values[train_mask].std(ddof=0)
        )
    for name in (*MATRIX_ROLES.texts, *WEIGHTED_TEXT_COLUMNS):
        values = loans[name].fillna(loans[name][train_mask].mode().min())
        if name in MATRIX_ROLES.ordered:
            features.append(values.map(MATRIX_ROLES.ordered[name].index))
        else:
            features.append(
                pd.get_dummies(values)[sorted(set(values[train_mask]))].add_prefix(name)
            )
            unseen_counts += ~values.isin(values[train_mask]) * (
                name in WEIGHTED_TEXT_COLUMNS
            )
    design = pd.concat(features, axis=1).astype(float)
    design = design - design[train_mask].mean()
    rates = loans.int_rate[train_mask]
    normal_matrix = design[train_mask].T @ design[train_mask] + np.eye(design.shape[1])
    weights = pd.Series(
        np.linalg.solve(normal_matrix, design[train_mask].T @ rates), design.columns
    )

    actual = (
        job_title_rate_model(spark, rough_data, tmp_path).toPandas().set_index("id")
    )
    assert sorted(actual.index) == sorted(loans.id)
    expected = design @ weights + rates.mean()
    np.testing.assert_allclose(actual.predicted_rate[loans.id], expected, atol=1e-3)
    np.testing.assert_array_equal(actual.unseen_count[loans.id], unseen_counts)
    levels = pd.read_parquet(tmp_path / "job_title_rate_levels")
    expected_weights = weights[levels.feature + levels.level]
    np.testing.assert_allclose(levels.coefficient, expected_weights, atol=1e-3)
    assert set(levels.groupby("feature").training_count.sum()) == {train_mask.sum()}
    scores = read_report(tmp_path, "job_title_rate_test_scores").set_index("metric")
    assert scores.model["mae"] < scores.baseline["mae"]


def test_high_cardinality_levels_remain_distributed(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    df = spark.range(210_000, numPartitions=4).selectExpr(
        "id",
        "1D AS constant",
        "IF(id % 3 = 0, 'clerk', 'title ' || id % 180000) AS title",
        "10 + sin(id) + id % 3 AS rate",
    )
    task = Task(("id",), "rate", FeatureRoles(("constant",)))
    model = fit_ridge_with_levels(df, task, ["title"])
    assert model.stages[0].tables["levels"].count() == 120_001
    assert max(len(str(stage.getOrDefault("state"))) for stage in model.stages) < 1_000

    predictions = model.transform(df).select("title", "rate", "predicted").toPandas()
    sizes, means = (
        predictions.groupby("title").rate.transform(agg) for agg in ("size", "mean")
    )
    intercept = np.average(means, weights=1 / (sizes + 1))
    expected = intercept + (means - intercept) * sizes / (sizes + 1)
    np.testing.assert_allclose(predictions.predicted, expected, atol=1e-3)


def test_nested_levels_outside_exact_block_converge_in_few_passes(spark, monkeypatch):
    monkeypatch.setattr(sparse_ridge, "EXACT_LEVELS", 4)
    df = spark.range(400, numPartitions=1).selectExpr(
        "sin(id) + id % 4 AS label",
        "array(cos(id)) AS feature_values",
        "array(id % 4, 4 + id % 40, NULL) AS ones",
    )
    design = sparse_ridge.SparseDesign(df, 1, 3, 44)
    ids = np.arange(400)
    dense_design = np.column_stack(
        [ids**0, np.cos(ids), np.eye(4)[ids % 4], np.eye(40)[ids % 40]]
    )
    normal_matrix = dense_design.T @ dense_design + np.diag([0] + [0.5] * 45)
    expected = np.linalg.solve(normal_matrix, dense_design.T @ (np.sin(ids) + ids % 4))
    assert np.linalg.norm(design.ridge(0.5) - expected) < 1e-4 and design.passes < 20
