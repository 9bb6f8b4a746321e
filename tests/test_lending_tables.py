"""Tests for lending job outputs and loan feature encoding."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml.training import load_model
from tablewright.plans.lending import cleaning, preparation
from tablewright.plans.lending.columns import ORDERED_LEVELS, POST_DECISION_COLUMNS
from tablewright.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    load,
    read_counts,
    read_csv_folder,
    read_report,
)


@pytest.fixture(scope="module")
def cleaned(spark, small_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cleaned")
    cleaning.loan_decision_union(spark, small_data, output_dir)
    return output_dir


def test_accepted_loans_exclude_dropped_and_post_decision_columns(cleaned):
    output_columns = set(pd.read_parquet(cleaned / "clean_accepted_loans"))
    dropped_columns = set(
        read_report(cleaned, "clean_accepted_loans_dropped_columns")["column_name"]
    )
    assert {"annual_inc_joint", "pymnt_plan"} <= dropped_columns
    assert output_columns.isdisjoint(
        {*dropped_columns, *POST_DECISION_COLUMNS, "issue_d", "fico_range_low"}
    )
    assert {*cleaning.ACCEPTED_CORE_COLUMNS, "revol_util"} <= output_columns


def test_rejected_loan_duplicates_are_counted_before_and_after_cleaning(
    cleaned, small_data
):
    raw = load(small_data, "rejected_loans")
    expected = {
        "rows": len(raw),
        "repeats_before": raw.duplicated().sum(),
        "repeats_after": 0,
    }
    assert read_counts(cleaned, "clean_rejected_loans_repeats") == expected


def test_export_and_samples_contain_all_rows_of_small_tables(cleaned):
    export_counts = read_csv_folder(cleaned / "loan_decisions.csv")[
        "app_status"
    ].value_counts()
    for status in ("accepted", "rejected"):
        stored = pd.read_parquet(cleaned / f"clean_{status}_loans")
        sample = read_csv_folder(cleaned / f"clean_{status}_loans_sample.csv")
        assert len(stored) == len(sample) == export_counts[status]


def reference_encode(loans, train_mask, scaled):
    roles, encoded = preparation.MATRIX_ROLES, {}
    for name in roles.numeric:
        imputed = loans[name].fillna(loans.loc[train_mask, name].median())
        standardised = (imputed - imputed[train_mask].mean()) / imputed[train_mask].std(
            ddof=0
        )
        encoded[f"num__{name}"] = standardised if scaled else imputed
    for name in roles.texts:
        imputed = loans[name].fillna(loans.loc[train_mask, name].mode().min())
        if name in roles.ordered:
            encoded[f"ord__{name}"] = imputed.map(roles.ordered[name].index)
        else:
            encoded |= {
                f"cat__{name}_{level}": imputed == level
                for level in set(imputed[train_mask])
            }
    matrix = pd.DataFrame(encoded).astype(float).assign(id=loans["id"])
    return matrix.melt("id", var_name="feature")


@pytest.mark.parametrize("scaled", [True, False])
def test_loan_encoder_is_fit_on_training_period_only(
    spark, rough_data, tmp_path, scaled
):
    loans = load(rough_data, "accepted_loans").dropna(subset="loan_amnt")
    valid_mask = np.all(
        [
            loans[name].isna() | loans[name].isin(levels)
            for name, levels in ORDERED_LEVELS.items()
        ],
        0,
    )
    train_mask = ~loans[valid_mask]["issue_d"].str.endswith("2023", na=False)
    expected = reference_encode(loans[valid_mask], train_mask, scaled)

    assert_same_rows(
        preparation.loan_feature_matrix(spark, rough_data, tmp_path, scaled), expected
    )
    quarantine_counts = read_counts(tmp_path, "loan_encoder_unknown_levels_set_aside")
    assert list(quarantine_counts.values()) == [(~valid_mask).sum()]
    (encoder,) = load_model(OutputFolder(spark, tmp_path), "loan_encoder").stages
    assert set(encoder.qualified_names) == set(expected["feature"])


def test_union_reuses_cleaned_tables_without_raw_data(spark, tiny_data, tmp_path):
    expected = cleaning.loan_decision_union(
        spark, tiny_data, tmp_path / "first"
    ).toArrow()
    actual = cleaning.loan_decision_union(
        spark,
        tmp_path / "no raw tables",
        tmp_path / "again",
        cleaned_dir=tmp_path / "first",
    )
    assert_same_rows(actual, expected)
