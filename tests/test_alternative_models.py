"""Test the alternative feature, ensemble, nearest-neighbour and threshold jobs on held-out data."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml.evaluation import MULTICLASS_METRICS
from tablewright.plans.football.forecasts import result_cross_validation
from tests.support import load


def test_lineup_model_outperforms_majority_baseline(spark, rough_data):
    scores = result_cross_validation(spark, rough_data, folds=2, repeats=2).toPandas()
    means = scores.pivot_table("score", "model", "metric")
    assert len(scores) == 3 * 4 * len(MULTICLASS_METRICS)
    assert means.loc["majority", "balanced_accuracy"] == pytest.approx(1 / 3)
    np.testing.assert_allclose(means.loc["majority"].filter(like="roc_auc"), 0.5)
    np.testing.assert_allclose(means["f1_micro"], means["accuracy"])
    assert means.loc["logistic", "roc_auc_ovr"] > 0.55
