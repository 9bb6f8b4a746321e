"""Tests for cross-validation, evaluation metrics and cross-validated searches."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml import evaluation
from tablewright.ml.learners import LeastSquares
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.plans.credit.outside_scores import threshold_sweep
from tests.support import load

ROLES = FeatureRoles(numeric=("x", "y", "noise"))
REGRESSION_TASK = Task(("id",), "amount", ROLES)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(600, 3)), columns=ROLES.numeric).round(1)
    amount = 2 * pdf["x"] + pdf["y"] + rng.normal(size=len(pdf))
    y_with_nulls = pdf["y"].mask(pdf.index % 9 == 0)
    return pdf.assign(
        id=pdf.index, y=y_with_nulls, amount=amount, flag=(amount > 2).astype(int)
    )


def test_rejects_metric_incompatible_with_task_type(spark):
    with pytest.raises(ValueError, match="roc_auc"):
        evaluation.evaluate(spark.range(1), [], REGRESSION_TASK, ["roc_auc"])


def test_threshold_sweep_matches_brute_force_metrics(spark, medium_data):
    applications = load(medium_data, "applications").dropna(
        subset=["target", "ext_source_2"]
    )
    risk = (1 - applications["ext_source_2"]).round(9)
    is_positive = applications["target"] == 1
    actual = (
        threshold_sweep(spark, medium_data)
        .toPandas()
        .set_index("threshold_pct")
        .sort_index()
    )
    assert list(actual.index) == list(range(101))
    for threshold_pct, row in actual.iterrows():
        is_flagged = risk > threshold_pct / 100
        true_positives = (is_flagged & is_positive).sum()
        flagged_count = is_flagged.sum()
        scores = [
            true_positives / max(flagged_count, 1),
            true_positives / is_positive.sum(),
            2 * true_positives / (flagged_count + is_positive.sum()),
        ]
        assert list(row[:4]) == pytest.approx([is_flagged.mean(), *scores])
    assert list(actual.index[actual["best"]]) == [actual["f1_score"].idxmax()]
    assert actual["f1_median"].between(actual["f1_q1"], actual["f1_q3"]).all()
    assert (actual["f1_median"] - actual["f1_score"]).abs().max() < 0.02
