"""Tests for model fitting on synthetic data, model persistence and training edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tablewright.ml import boosting, learners
from tablewright.ml.logit import LogitTable, compute_logit_inference
from tablewright.ml.preparation import FeatureRoles, fit_encoder
from tablewright.ml.stages import Formula
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_best, fit_model, load_model, save_model
from tablewright.ml.trees import leaves_of, compute_split_shares, get_tree_stage
from tablewright.runtime import create_small_dataframe
from tablewright.sources.outputs import OutputFolder

ROLES = FeatureRoles(numeric=("x", "y", "noise", "constant"))
BINARY_TASK = Task(("id",), "flag", ROLES, ("no", "yes"))
MULTICLASS_TASK = Task(("id",), "band", ROLES, (0, 1, 2))
REGRESSION_TASK = Task(("id",), "amount", ROLES)
SMALL_BOOSTED_LEARNER = learners.Boosted(trees=6)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(1_500, 3)), columns=["x", "y", "noise"])
    amount = 2 * pdf["x"] - pdf["y"] + rng.normal(scale=0.2, size=len(pdf))
    pdf = pdf.assign(
        id=pdf.index,
        constant=0.1,
        noise=pdf["noise"].mask(pdf.index % 7 == 0),
        amount=amount,
        flag=np.where(amount > 1.5, "yes", "no"),
        band=np.digitize(amount, [-1, 2]),
    )
    return spark.createDataFrame(pdf)


def predict_holdout(spark, fold, learner, task, output_dir):
    model = fold.fit(learner, fold.encoder())
    output = OutputFolder(spark, output_dir)
    save_model(model, output, "model")
    original_rows, reloaded_rows = (
        sorted(
            pipeline.transform(fold.held_out)
            .select("id", "label", task.answer)
            .collect()
        )
        for pipeline in (model, load_model(output, "model"))
    )
    _, labels, predictions = map(np.array, zip(*original_rows))
    np.testing.assert_allclose(
        [row[2] for row in reloaded_rows], predictions, atol=1e-12
    )
    return pd.Series(labels), predictions


def test_logit_inference_is_empty_under_perfect_separation(spark):
    df = spark.range(40, numPartitions=1).selectExpr(
        "id AS x", "int(id >= 20) AS label"
    )
    assert compute_logit_inference(LogitTable(df, ["x"], 2), ["low", "high"]).isEmpty()


def test_fit_is_independent_of_row_order_and_partitioning(planted):
    first, second = (
        fit_model(df, BINARY_TASK, learners.Forest(trees=5))
        for df in (planted, planted.orderBy("y").repartition(7))
    )
    assert leaves_of(get_tree_stage(first)) == leaves_of(get_tree_stage(second))
    split_shares = compute_split_shares(first)
    assert (sum(split_shares.values()), split_shares["constant"]) == (
        pytest.approx(1),
        0,
    )


def test_single_class_produces_constant_model(planted):
    model = fit_model(planted.where("flag = 'yes'"), BINARY_TASK, SMALL_BOOSTED_LEARNER)
    assert model.transform(planted).select("probabilities").distinct().collect() == [
        ([0, 1],)
    ]


def test_fit_best_selects_learner_with_lowest_holdout_error(planted):
    candidates = [learners.Baseline(), learners.LeastSquares(), SMALL_BOOSTED_LEARNER]
    model, errors = fit_best(planted, REGRESSION_TASK, candidates, "mae")
    assert min(errors, key=errors.get) == learners.LeastSquares()
    assert get_tree_stage(model) is None


def test_unseen_categories_and_all_null_columns_encode_as_zeros(spark):
    schema = "empty double, kind string"
    train_df = create_small_dataframe(
        spark, [(None, "b"), (None, "a"), (None, None)], schema
    )
    encoder = fit_encoder(
        train_df, FeatureRoles(numeric=("empty",), categorical=("kind",))
    )
    encoded_df = encoder.transform(
        create_small_dataframe(spark, [(None, "new"), (None, None)], schema)
    )
    assert encoder.qualified_names == ["num__empty", "cat__kind_a", "cat__kind_b"]
    assert encoded_df.select(F.col("feature_values")).collect() == [
        ([0, 0, 0],),
        ([0, 1, 0],),
    ]


def test_boosting_applies_hyperparameters_and_early_stopping_on_small_data(
    planted, monkeypatch
):
    learner = learners.Boosted(
        min_leaf=40, row_share=0.9, feature_share=0.8, patience=2
    )
    noise_task = Task(("id",), "x", FeatureRoles(numeric=("y", "noise")))
    fitted_trees = []
    monkeypatch.setattr(
        boosting, "leaves_of", lambda tree: fitted_trees.append(tree) or leaves_of(tree)
    )
    retained_trees = get_tree_stage(
        fit_model(planted.where("id < 150"), noise_task, learner)
    )["trees"]
    for tree in fitted_trees:
        params = (tree.getMinInstancesPerNode(), tree.getSubsamplingRate())
        assert (*params, tree.getFeatureSubsetStrategy()) == (40, 0.9, "0.8")
    assert (
        len(retained_trees) + 2 == len({tree.getSeed() for tree in fitted_trees}) < 50
    )


def test_failed_save_preserves_previous_model(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    df = spark.range(1)
    save_model(PipelineModel([Formula({"predicted": "1"})]), output, "model")
    failing_df = df.selectExpr("string(raise_error('made up')) AS fault")
    failing_stage = learners.NeighbourFinder({"donors": failing_df})
    with pytest.raises(PySparkException, match="made up"):
        save_model(
            PipelineModel([Formula({"predicted": "2"}), failing_stage]), output, "model"
        )
    assert load_model(output, "model").transform(df).first().predicted == 1
    save_model(PipelineModel([Formula({"predicted": "3"})]), output, "model")
    assert load_model(output, "model").transform(df).first().predicted == 3
