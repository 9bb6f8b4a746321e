"""Tests for training jobs against simple baselines, and for scoring requests with saved models."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.ml.training import load_model
from tablewright.plans.credit import default_models
from tablewright.plans.credit.comparison import voting_ensemble
from tablewright.plans.images.classifier import image_class_model
from tablewright.plans.scoring.responses import score_default_requests
from tablewright.sources.outputs import OutputFolder
from tablewright.streaming.scoring import answer_new_requests
from tests.support import roc_auc, assert_same_rows, load, read_report

DEFAULT_JOBS = {
    "default_full_history": (default_models.default_model_full_history, 0.53),
    "default_no_history": (default_models.default_model_no_history, 0.47),
}


def assert_20_percent_holdout(pdf, stratify_by):
    for _, split in pdf.groupby(stratify_by)["split"]:
        assert (split == "test").sum() == round(len(split) / 5)


@pytest.fixture(scope="module")
def trained(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


@pytest.fixture(scope="module")
def defaults(spark, medium_data, trained):
    return {
        name: job(spark, medium_data, trained).toPandas()
        for name, (job, _) in DEFAULT_JOBS.items()
    }


@pytest.mark.parametrize("name", DEFAULT_JOBS)
def test_default_model_auc_is_comparable_to_external_score(
    spark, medium_data, defaults, trained, name
):
    threshold = DEFAULT_JOBS[name][1]
    applications = load(medium_data, "applications")
    predictions = defaults[name].merge(applications[["sk_id_curr", "ext_source_2"]])
    assert_20_percent_holdout(predictions, "target")
    assert (
        predictions["predicted"] == (predictions["probability"].round(3) > threshold)
    ).all()
    for _, split in predictions.dropna().groupby("split"):
        baseline_auc = roc_auc(split["target"], -split["ext_source_2"])
        assert roc_auc(split["target"], split["probability"]) > baseline_auc - 0.02
    assert (
        load_model(OutputFolder(spark, trained), name).stages[-1]["threshold"]
        == threshold
    )


@pytest.mark.usefixtures("defaults")
def test_batch_and_streaming_default_predictions_match(
    spark, rough_data, trained, tmp_path
):
    batch = score_default_requests(
        spark, rough_data, tmp_path / "bulk", trained
    ).toPandas()
    is_flagged = batch["payment_issue_probability"] > batch["best_threshold"]
    assert (is_flagged == (batch["result_for_threshold"] == "Payment Issues")).all()
    assert batch["request_id"].is_unique and 0.1 < is_flagged.mean() < 0.9

    requests = pq.read_table(f"{rough_data}/scoring_requests.parquet").slice(0, 300)
    (tmp_path / "arrivals").mkdir()
    pq.write_table(requests, tmp_path / "arrivals" / "first.parquet")
    streamed = answer_new_requests(
        spark, tmp_path / "arrivals", tmp_path / "stream", trained
    )
    assert_same_rows(
        streamed, batch[batch["request_id"].isin(requests["request_id"].to_pylist())]
    )


def test_voting_ensemble_averages_member_probabilities(spark, medium_data):
    scores = load(medium_data, "applications")[["sk_id_curr", "ext_source_2"]]
    predictions = voting_ensemble(spark, medium_data).toPandas().merge(scores)
    np.testing.assert_allclose(
        predictions["p_vote"],
        predictions[["p_logistic", "p_tree", "p_boosted"]].mean(axis=1),
    )
    holdout = predictions[predictions["split"] == "test"].dropna()
    baseline_auc = roc_auc(holdout["target"], -holdout["ext_source_2"])
    assert roc_auc(holdout["target"], holdout["p_vote"]) > baseline_auc


def test_image_classifier_training_loss_beats_uniform_baseline(
    spark, rough_data, tmp_path
):
    predictions = image_class_model(spark, rough_data, tmp_path).toPandas()
    assert len(predictions) == len(load(rough_data, "embeddings").dropna())
    assert_20_percent_holdout(predictions, "label")
    is_correct = predictions["label"] == predictions["predicted"]
    assert (
        (predictions["label_probability"] == predictions["confidence"]) == is_correct
    ).all()
    losses = (
        -np.log(predictions["label_probability"]).groupby(predictions["split"]).mean()
    )
    assert losses["train"] < np.log(predictions["label"].nunique())
    report = read_report(tmp_path, "image_class_scores").set_index("split")
    assert report["cross_entropy"].to_dict() == pytest.approx(losses.to_dict())
