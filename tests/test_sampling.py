"""Samples, splits and folds have the expected sizes and are independent of input partitioning."""

import math

import pandas as pd
import pytest

from tablewright.operators import sampling
from tablewright.plans.credit.comparison import stratified_folds
from tablewright.plans.lending.cleaning import (
    load_labelled_decisions,
    proportional_loan_sample,
)
from tablewright.plans.lending.preparation import balanced_resample
from tests.support import load, read_csv_folder, settings


@pytest.fixture(scope="module")
def classes(spark):
    label_expr = "CASE WHEN id < 1 THEN 'single' WHEN id < 101 THEN 'small' ELSE 'large' END AS label"
    return spark.range(1_101).selectExpr("id", label_expr)


def test_three_way_splits_are_exact_in_every_stratum(classes):
    splits = sampling.with_split(
        classes, ["id"], ["label"], test=0.2, validation=0.2
    ).toPandas()
    assert pd.crosstab(splits["label"], splits["split"]).to_dict("index") == {
        "large": {"test": 200, "train": 640, "validation": 160},
        "single": {"test": 0, "train": 1, "validation": 0},
        "small": {"test": 20, "train": 64, "validation": 16},
    }


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.with_split(df, ["id"], ["label"], seed=seed),
        lambda df, seed: sampling.with_folds(df, ["id"], seed=seed),
        lambda df, seed: sampling.sample_rows(df, 0.3, seed=seed),
        lambda df, seed: sampling.with_balanced_sample_counts(
            df, ["id"], "label", seed
        ),
    ],
    ids=["split", "folds", "sample", "resample"],
)
def test_sampling_depends_on_seed_but_not_partitioning(spark, classes, draw):
    baseline = sorted(draw(classes, 1).collect())
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert sorted(draw(classes.repartition(5), 1).collect()) == baseline
    assert sorted(draw(classes, 2).collect()) != baseline


def test_duplicate_rows_are_sampled_independently(classes):
    assert 280 < sampling.sample_rows(classes.drop("id"), 0.3).count() < 380


def test_folds_are_balanced_and_reassigned_on_each_repeat(spark, rough_data):
    assignments = stratified_folds(spark, rough_data).toPandas()
    class_counts = load(rough_data, "applications")["target"].value_counts()
    test_rows = assignments[assignments["split"] == "test"]
    assert len(assignments) == 10 * class_counts.sum()
    assert (
        test_rows["fold"].isna().all()
        and (test_rows["sk_id_curr"].value_counts() == 10).all()
    )
    assert (test_rows["target"].value_counts() / 10).to_dict() == (
        class_counts / 5
    ).round().to_dict()

    train_rows = assignments[assignments["split"] == "train"]
    fold_sizes = pd.crosstab(
        [train_rows["repeat_no"], train_rows["target"]], train_rows["fold"]
    )
    assert list(fold_sizes) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    folds = train_rows.pivot(index="sk_id_curr", columns="repeat_no", values="fold")
    assert folds.drop(columns=0).eq(folds[0], axis=0).mean().between(0.14, 0.26).all()


def test_accepted_and_rejected_loans_are_sampled_at_same_rate(
    spark, small_data, tmp_path
):
    population_counts = (
        load_labelled_decisions(spark, small_data)
        .toPandas()["app_status"]
        .value_counts()
    )
    sample = proportional_loan_sample(
        spark, small_data, tmp_path, size=2_000
    ).toPandas()
    rate = 2_000 / population_counts["rejected"]
    assert set(sample["sample_rate"]) == {rate}
    for status, sample_count in sample["app_status"].value_counts().items():
        expected = population_counts[status] * rate
        assert abs(sample_count - expected) < 4 * math.sqrt(expected * (1 - rate))
    assert len(read_csv_folder(tmp_path / "loan_decision_sample.csv")) == len(sample)


def test_resample_is_approximately_balanced_across_grades(spark, rough_data, tmp_path):
    loans = balanced_resample(spark, rough_data, tmp_path).toPandas()
    grade_totals = loans.drop(columns="id").groupby("grade").sum()
    expected_count = len(loans) / len(grade_totals)
    assert len(loans) == load(rough_data, "accepted_loans")["grade"].count()
    assert grade_totals["balanced_weight"].to_numpy() == pytest.approx(expected_count)
    assert grade_totals["draw_weight"].to_numpy() == pytest.approx(1)
    assert grade_totals["copies"].to_numpy() == pytest.approx(
        expected_count, abs=4 * expected_count**0.5
    )
    written_counts = pd.read_parquet(tmp_path / "balanced_resample")[
        "id"
    ].value_counts()
    assert (
        written_counts.to_dict()
        == loans[loans["copies"] > 0].set_index("id")["copies"].to_dict()
    )
