"""Test histogram-based boosting against a reference that runs one Spark ML fit per tree."""

import gc
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tablewright.ml import boosting, histograms, learners, trees
from tablewright.ml.histograms import BinnedRows, choose_task_count
from tablewright.ml.learners import Boosted, Tree
from tablewright.ml.preparation import FeatureRoles, fit_encoder
from tablewright.ml.tasks import LabelCounts, Task, TrainingSet
from tablewright.ml.trees import Nodes

ROLES = FeatureRoles(("constant", "x", "y", "weak", "coin", "noise"))


def make_training_set(spark, n_rows, target, decimals=9):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 5)), columns=ROLES.numeric[1:]).round(
        decimals
    )
    pdf = pdf.assign(id=pdf.index, constant=1.0, coin=np.sign(pdf.coin))
    amount = (
        2 * pdf.x - 2 * pdf.y.abs() + pdf.weak / 2 + pdf.coin + rng.normal(size=n_rows)
    )
    pdf = pdf.assign(
        amount=amount, flag=(amount + 4 * rng.normal(size=n_rows) > 0).astype(int)
    )
    class_counts = tuple(np.bincount(pdf.flag).tolist()) if target == "flag" else None
    task = Task(("id",), target, ROLES, class_counts and (0, 1))
    df = task.arrange(spark.createDataFrame(pdf), n_rows)
    encoder = fit_encoder(df, ROLES, "mean")
    return TrainingSet.encode(
        df, encoder, LabelCounts(n_rows, pdf[target].mean(), class_counts)
    )


def assert_same_model(actual, expected):
    actual_leaves, expected_leaves = (
        {leaf.path + (index,): leaf.value for index, leaf in enumerate(model.leaves())}
        for model in (actual, expected)
    )
    assert actual_leaves == pytest.approx(expected_leaves)
    assert actual["gain_shares"] == pytest.approx(expected["gain_shares"])


def test_boosting_large_table_avoids_per_tree_spark_ml_fit(spark, monkeypatch):
    monkeypatch.setattr(boosting, "RandomForestRegressor", None)
    (model,) = Boosted(trees=3).fit(make_training_set(spark, 60_000, "amount"))
    assert len(model["trees"]) == 3 and np.argmax(model["gain_shares"]) == 1


@pytest.mark.parametrize("target", ["amount", "flag"])
def test_histogram_boosting_matches_spark_ml_across_feature_subsets(
    spark, monkeypatch, target
):
    monkeypatch.setattr(boosting, "_LEVELS_PER_STORE", 5)
    monkeypatch.setattr(BinnedRows, "_UPDATES_PER_CHECKPOINT", 2)
    learner = Boosted(trees=6, patience=2)
    training = make_training_set(spark, 1_500, target)
    boosters = []
    for histogram_threshold in (0, 10**9):
        monkeypatch.setattr(boosting, "_LEAST_TOTALLED_VALUES", histogram_threshold)
        boosters.append(learner.booster(training))
    for features in (range(6), [1, 2, 4], [0]):
        for booster in boosters:
            booster.restrict(features)
        assert_same_model(*(learner.finish(booster)[0] for booster in boosters))
        losses = (
            [(r.training_loss, r.held_out_loss) for r in b.rounds] for b in boosters
        )
        np.testing.assert_allclose(*losses)


def test_subsampling_is_seeded_and_independent_of_partitioning(spark):
    training = make_training_set(spark, 60_000, "flag")
    learner = Boosted(trees=3)
    (baseline,) = learner.fit(training)
    for variant in (
        replace(learner, row_share=0.4),
        replace(learner, feature_share=0.4),
    ):
        (model,) = variant.fit(training)
        assert_same_model(
            model, *variant.fit(replace(training, rows=training.rows.repartition(5)))
        )
        assert model["gain_shares"] != pytest.approx(baseline["gain_shares"])


@pytest.mark.parametrize("most_swept", [0, 127], ids=["followed", "swept"])
def test_unbalanced_tree_routes_rows_to_correct_leaves(monkeypatch, most_swept):
    monkeypatch.setattr(trees, "_MOST_SWEPT_NODES", most_swept)
    tree = (
        Nodes.single(0.0)
        .split([0], [1], [4], np.zeros(2))
        .split([2], [0], [7], np.zeros(2))
    )
    assert tree.reached(np.array([[9, 7, 8], [4, 5, 5]], np.uint8)).tolist() == [
        1,
        3,
        4,
    ]


def test_batch_fitted_decision_trees_match_spark_ml_predictions(spark, monkeypatch):
    training = make_training_set(spark, 1_500, "flag", 0)
    variants = [Tree(20, 400, 4), Tree(90, 2, 3)]
    spark_ml_fits = [variant.fit(training) for variant in variants]
    monkeypatch.setattr(learners, "_LEAST_ROWS_BINNED_ONCE", 0)
    monkeypatch.setattr(learners, "DecisionTreeClassifier", None)
    (batch_learner,) = {variant.shared_work() for variant in variants}
    for pair in zip(
        batch_learner.fit_variants(variants, training), spark_ml_fits, strict=True
    ):
        predictions = (
            PipelineModel(stages).transform(training.rows) for stages in pair
        )
        probs = (df.select("probabilities").collect() for df in predictions)
        np.testing.assert_allclose(*probs, atol=1e-12)


def bytes_per_task(booster):
    return (
        booster._blocks._blocks.glom()
        .map(lambda blocks: len(pickle.dumps(blocks)))
        .collect()
    )


def test_scan_reads_compact_balanced_partitions_and_returns_unpadded_bins(
    spark, monkeypatch
):
    training = make_training_set(spark, 60_000, "flag")
    totals = BinnedRows.totals
    results = []
    monkeypatch.setattr(
        BinnedRows, "totals", lambda *a: results.append(totals(*a)) or results[-1]
    )
    booster = Boosted().booster(training)
    booster.grow(1, 1)
    assert results[0][0][0].shape == (3, 1, 1 + 4 * 32 + 2)
    task_bytes = bytes_per_task(booster)
    assert sum(task_bytes) < 60_000 * 9 and max(task_bytes) < 1.1 * min(task_bytes)


def test_task_count_fills_scheduling_waves():
    assert [choose_task_count(size * 2**20, 12) for size in (1, 32, 400, 800)] == [
        2,
        4,
        12,
        24,
    ]


def test_scan_leaves_few_gc_tracked_objects_on_worker(spark):
    aggregate = (
        Boosted().booster(make_training_set(spark, 60_000, "flag"))._blocks._add_up
    )

    def measure_gc_tracked_ratio(_):
        allocated_objects = [[] for _ in range(20_000)]
        aggregate({}, [])
        return len(gc.get_objects()) / len(allocated_objects)

    assert (
        spark.sparkContext.parallelize([0], 1).map(measure_gc_tracked_ratio).sum() < 0.1
    )


def test_eliminated_features_are_pruned_from_scans(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_LEVELS_PER_STORE", 3)
    training = make_training_set(spark, 6_000, "flag")
    learner = Boosted(trees=4)
    pad_expr = "concat(array_repeat(0D, 94), feature_values) AS feature_values"
    wide = replace(
        training, rows=training.rows.selectExpr(pad_expr, "label", "weight", "draw")
    )
    pruned = learner.booster(wide)
    unpruned = learner.booster(wide)
    unpruned._blocks.narrow_to = lambda features: True
    for features in (range(100), range(95, 100), [95, 98], [3, 96, 97]):
        pruned.restrict(features)
        unpruned.restrict(features)
        assert_same_model(*learner.finish(pruned), *learner.finish(unpruned))
    assert sum(bytes_per_task(pruned)) < sum(bytes_per_task(unpruned)) / 5


def test_identical_binned_rows_are_deduplicated(spark):
    training = make_training_set(spark, 30_000, "flag")
    slice_expr = "slice(feature_values, 2, 2) AS feature_values"
    narrow_df = training.rows.selectExpr(slice_expr, "label", "weight", "draw")
    data = boosting.BoostingDataset(narrow_df, boosting.LOG_LOSS, 0.1)
    settings = boosting.TreeSettings(0.3, 3, 3_000, 1, 1)
    boosters = [
        boosting.HistogramBooster(data, settings, data.in_blocks(flag))
        for flag in (False, True)
    ]
    for booster in boosters:
        booster.grow(3, 3)
    assert_same_model(*(booster.best_model() for booster in boosters))
    np.testing.assert_allclose(*([r.held_out_loss for r in b.rounds] for b in boosters))
    assert (
        boosters[0]._blocks._blocks.map(lambda block: block[0].shape[1]).sum()
        <= 4 * 32**2
    )


@pytest.mark.parametrize("target", ["amount", "flag"])
def test_root_split_prediction_saves_scans_without_changing_model(
    spark, monkeypatch, target
):
    training = make_training_set(spark, 60_000, target)
    totals = BinnedRows.totals
    scans = []
    monkeypatch.setattr(
        BinnedRows, "totals", lambda *a: scans.append(totals(*a)) or scans[-1]
    )
    learner = Boosted(trees=12, max_depth=2, patience=12)
    (model,) = learner.fit(training)
    assert len(scans) <= 18
    monkeypatch.setattr(
        histograms.RootSplitPredictor,
        "after",
        lambda *_: histograms.SplitSide(5, 3, False),
    )
    assert_same_model(model, *learner.fit(training))


def test_tree_hyperparameter_search_bins_medium_table_once(spark, monkeypatch):
    monkeypatch.setattr(learners, "DecisionTreeClassifier", None)
    variants = [Tree(min_leaf, max_depth=2) for min_leaf in (*range(1, 20), 30_001)]
    fitted = Tree().fit_variants(variants, make_training_set(spark, 60_000, "flag"))
    assert [len(stages[0].leaves()) > 2 for stages in fitted] == [True] * 19 + [False]


def test_forest_on_medium_table_trains_from_histograms(spark, monkeypatch):
    monkeypatch.setattr(learners, "RandomForestClassifier", None)
    (model,) = learners.Forest(3, 5, 2, "all").fit(
        make_training_set(spark, 90_000, "flag")
    )
    assert len(model["trees"]) == 3 and np.argmax(model["gain_shares"]) == 1


def test_blocks_are_cached_deserialized_with_dictionary_encoded_labels(spark):
    training = make_training_set(spark, 60_000, "amount")
    df = training.rows.selectExpr(
        "feature_values", "round(label, 2) AS label", "weight", "draw"
    )
    booster = Boosted().booster(replace(training, rows=df))
    booster.grow(10, 10)
    assert booster._blocks._blocks.getStorageLevel().deserialized
    assert sum(bytes_per_task(booster)) < 60_000 * (6 + 8 + 3)
