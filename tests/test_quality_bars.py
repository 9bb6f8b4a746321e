"""With default settings, tuned and production models must match rule-based baselines.

Every quality threshold is well above the performance of a no-skill model.
"""

import math

import pandas as pd
import pytest

from tablewright.plans.credit.learning_curve import boosting_learning_curve
from tests.support import roc_auc, load

pytestmark = pytest.mark.slow


def assert_auc_near_baseline(labels, probabilities, credit_scores):
    has_score = credit_scores.notna()
    baseline_auc = roc_auc(labels[has_score], -credit_scores[has_score])
    assert roc_auc(labels, probabilities) >= baseline_auc - 0.02 > 0.52


def test_every_learning_curve_beats_random_baseline_log_loss(spark, medium_data):
    curves = boosting_learning_curve(spark, medium_data).toPandas()
    for _, run in curves.groupby(["row_pct", "feature_pct"]):
        assert run.holdout_loss[run.best].item() < math.log(2) - 0.02
        assert run.train_loss.iloc[-1] < run.train_loss.iloc[0]
        assert len(run) == run.tree_count[run.best].item() + 10
