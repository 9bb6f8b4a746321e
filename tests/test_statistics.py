"""Compare correlations, significance tests, VIF, PCA and ridge fits with pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import correlation, regression
from tablewright.operators.linear_summary import summarise
from tablewright.plans.credit import exploration
from tablewright.plans.lending import assessment, preparation, screening
from tablewright.plans.lending.columns import (
    BORROWER_NUMERIC_COLUMNS,
    CREDIT_FILE_COLUMNS,
)
from tests.support import (
    assert_same_rows,
    load,
    read_report,
    standardised,
    student_p_value,
    add_intercept,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def loans(rough_data):
    return load(rough_data, "accepted_loans")


@pytest.fixture(scope="module")
def applications(rough_data):
    return load(rough_data, "applications")


def codes(values):
    return np.unique(values, return_inverse=True)[1]


def test_pearson_uses_pairwise_complete_rows(spark, rough_data, loans):
    numeric_pdf = loans.select_dtypes("number")
    non_null = numeric_pdf.notna().astype(int)
    pairs = pd.DataFrame(
        {"pair_count": (non_null.T @ non_null).stack(), "r": numeric_pdf.corr().stack()}
    )
    pairs = (
        pairs.rename_axis(["feature_a", "feature_b"])
        .reset_index()
        .query("feature_a < feature_b")
    )
    expected = pairs.assign(r_shown=pairs["r"].mask(pairs["r"].abs() < 0.1, 0))
    assert_same_rows(screening.pearson_matrix(spark, rough_data), expected)


def test_pearson_is_numerically_stable_with_outliers_and_null_for_constants(spark):
    df = spark.range(1_000, numPartitions=4).selectExpr(
        "IF(id % 50 = 0, NULL, double(id)) AS a",
        "IF(id % 50 = 0, 1e15, 1e9 + id / 8) AS b",
        "IF(id % 50 = 0, 7.3D, 0.1D) AS c",
    )
    r = {
        (a, b): value
        for a, b, _, value in correlation.pearson_pairs(df, "abc").collect()
    }
    assert (r["a", "b"], r["a", "c"]) == (pytest.approx(1, abs=1e-9), None)


def test_spearman_with_p_values(spark, rough_data, applications):
    rows = exploration.spearman_significance(spark, rough_data).collect()
    assert len(rows) == 28
    for row in rows:
        pair = applications[[row.feature_a, row.feature_b]].dropna()
        rho = pair.rank().corr().iloc[0, 1]
        dof = len(pair) - 2
        p_value = student_p_value(rho * math.sqrt(dof / (1 - rho**2)), dof)
        assert row[2:5] == pytest.approx((len(pair), rho, p_value), rel=1e-6)
        assert row.stars == "*" * sum(p_value <= alpha for alpha in (0.05, 0.01, 0.001))


def test_spearman_handles_perfect_correlation_constants_and_too_few_rows(spark):
    df = spark.range(9).selectExpr(
        "id", "-exp(id) AS falling", "1 AS flat", "IF(id < 2, id, NULL) AS short"
    )
    pairs_df = correlation.spearman_pairs(
        df, [("id", "falling"), ("id", "flat"), ("id", "short")]
    )
    assert sorted(correlation.with_significance(pairs_df, "rho").collect()) == [
        ("id", "falling", 9, -1.0, 0.0, "***"),
        ("id", "flat", 9, None, None, None),
        ("id", "short", 2, None, None, None),
    ]


def test_each_group_keeps_feature_most_correlated_with_interest_rate(
    spark, rough_data, loans
):
    rho = loans.select_dtypes("number").corr("spearman")
    expected = []
    for group_name, group in screening.SIMILAR_FEATURES.items():
        target_corr = rho.loc[list(group.members), "int_rate"].round(2)
        best = target_corr.idxmax() if group.rising else target_corr.idxmin()
        for feature in group.members:
            corr_with_best = rho.loc[feature, best]
            expected.append(
                (
                    feature,
                    group_name,
                    target_corr[feature],
                    best,
                    corr_with_best,
                    feature != best and corr_with_best > 0.01,
                )
            )
    actual_df = screening.prune_correlated(spark, rough_data)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_clusters_are_connected_components_of_strong_correlations(
    spark, rough_data, applications
):
    adjacency = applications.select_dtypes("number").iloc[:, 2:].corr().abs() >= 0.5
    expected = []
    for feature in adjacency:
        cluster = [feature]
        for member in cluster:
            cluster += [
                neighbour
                for neighbour in adjacency.index[adjacency[member]]
                if neighbour not in cluster
            ]
        expected.append(
            (
                feature,
                min(cluster),
                len(cluster),
                adjacency[feature].drop(feature).sum(),
            )
        )
    actual_df = exploration.feature_clusters(spark, rough_data)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_regression_f_scores_of_label_encoded_features(spark, rough_data, loans):
    complete_rows = loans[[*screening.ENCODED_FEATURES, "int_rate"]].dropna()
    expected, dof = [], len(complete_rows) - 2
    for feature in screening.ENCODED_FEATURES:
        r = np.corrcoef(codes(complete_rows[feature]), complete_rows["int_rate"])[0, 1]
        f_score = r**2 * dof / (1 - r**2)
        p_value = student_p_value(f_score**0.5, dof)
        expected.append(
            (
                feature,
                len(complete_rows),
                complete_rows[feature].nunique(),
                r,
                f_score,
                p_value,
            )
        )
    actual_df = screening.regression_f_scores(spark, rough_data)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), tolerance=1e-7
    )


def test_pruning_drops_high_vif_features_and_recomputes_vif(spark, rough_data, loans):
    expected, features = [], list(CREDIT_FILE_COLUMNS)
    for iteration in (0, 1):
        complete_rows = loans[features].dropna()
        for feature in list(complete_rows):
            _, (rss,), _, _ = np.linalg.lstsq(
                complete_rows.drop(columns=feature), complete_rows[feature]
            )
            vif = (complete_rows[feature] ** 2).sum() / rss
            is_dropped = iteration == 0 and vif > 10 and feature != "open_acc"
            expected.append((iteration, feature, len(complete_rows), vif, is_dropped))
            if is_dropped:
                features.remove(feature)
    actual_df = screening.vif_pruning(spark, rough_data)
    assert_same_rows(actual_df, pd.DataFrame(expected, columns=actual_df.columns))


def test_collinear_columns_have_null_vif_and_minimum_norm_coefficients(spark):
    df = spark.range(200).selectExpr("sin(id) AS a", "2 * sin(id) AS b", "cos(id) AS c")
    summary = summarise(df.selectExpr("*", "5 * a + c + 3 AS y"), "abcy")
    fit = summary.ordinary_fit("abc", "y")
    assert (fit.is_unique, summary.independent("abc")) == (False, ["a", "c"])
    assert [fit.intercept, *fit.coefficients] == pytest.approx([3, 1, 2, 1])
    vifs = regression.compute_vif(summarise(df, "abc"), intercept=True)
    assert vifs == {"a": None, "b": None, "c": pytest.approx(1, abs=1e-3)}


def test_pca_matches_numpy(spark, rough_data, loans):
    features = loans.dropna(subset="loan_amnt").set_index("id")[
        list(CREDIT_FILE_COLUMNS)
    ]
    scaled = standardised(features.fillna(features.median()))
    eigenvalues, eigenvectors = (
        np.flip(array, -1) for array in np.linalg.eigh(scaled.cov())
    )
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(12)]
    )
    scores = scaled @ eigenvectors
    projection = (
        scores.iloc[:, :5]
        .set_axis([f"pc{n}" for n in range(1, 6)], axis=1)
        .reset_index()
    )
    assert_same_rows(
        preparation.pca_projection(spark, rough_data), projection, tolerance=1e-8
    )

    variance_ratios = eigenvalues / eigenvalues.sum()
    expected = [
        (
            n + 1,
            feature,
            weight,
            weight * eigenvalues[n] ** 0.5,
            scaled[feature].corr(scores[n]),
        )
        + (
            variance_ratios[n],
            variance_ratios[: n + 1].sum(),
            (variance_ratios.cumsum() < 0.95).sum() + 1,
        )
        for n in range(12)
        for feature, weight in zip(CREDIT_FILE_COLUMNS, eigenvectors[:, n])
    ]
    actual_df = preparation.pca_report(spark, rough_data)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), tolerance=1e-8
    )


def test_ridge_coefficients_and_cross_validated_mae(spark, rough_data, loans):
    complete_rows = loans[
        [*BORROWER_NUMERIC_COLUMNS, *CREDIT_FILE_COLUMNS, "int_rate"]
    ].dropna()
    target = complete_rows.pop("int_rate")
    design_matrix = standardised(complete_rows)
    centred_target = target - target.mean()
    actual = screening.ridge_importance(spark, rough_data).toPandas()
    assert len(actual) == 80
    for exponent, fit in actual.set_index("feature").groupby("alpha_exponent"):
        coefficients = np.linalg.solve(
            design_matrix.T @ design_matrix + 10.0**exponent * np.eye(16),
            design_matrix.T @ centred_target,
        )
        np.testing.assert_allclose(
            fit["coefficient"][list(design_matrix)], coefficients, rtol=1e-7
        )
        assert list(fit["importance_rank"]) == list(
            fit["coefficient"].abs().rank(ascending=False)
        )
        train_mae = (centred_target - design_matrix @ coefficients).abs().mean()
        assert fit["cv_mae"].between(train_mae, 1.1 * train_mae).all()
    assert set(actual.loc[actual["chosen"], "cv_mae"]) == {actual["cv_mae"].min()}


def test_residual_statistics_by_prediction_bin(spark, rough_data, loans, tmp_path):
    complete_rows = loans[[*assessment.DIAGNOSTIC_FEATURES, "int_rate"]].dropna()
    target = complete_rows.pop("int_rate")
    predicted = (
        add_intercept(complete_rows)
        @ np.linalg.lstsq(add_intercept(complete_rows), target)[0]
    )
    fitted = pd.DataFrame(
        {"predicted": predicted, "actual": target, "residual": target - predicted}
    )
    bins = np.minimum(
        19, (20 * (predicted - predicted.min()) / np.ptp(predicted)).astype(int)
    )
    expected = [
        (bin_index, len(bin_rows), *bin_rows.mean(), bin_rows["residual"].std())
        + tuple(bin_rows["residual"].quantile([0.05, 0.5, 0.95]))
        for bin_index, bin_rows in fitted.groupby(bins)
    ]
    actual_df = assessment.residual_report(spark, rough_data, tmp_path)
    assert_same_rows(
        actual_df, pd.DataFrame(expected, columns=actual_df.columns), tolerance=1e-8
    )
    assert len(pd.read_parquet(tmp_path / "rate_residuals")) == len(complete_rows)
    assert len(read_report(tmp_path, "rate_residual_quantiles")) == 99


@pytest.mark.usefixtures("many_partitions")
def test_spearman_matches_pandas_when_only_frequent_ranks_are_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation, "_MOST_HOT_VALUES", 10)
    df = spark.range(300).selectExpr(
        "id % 2 a",
        "IF(id % 3 = 0, 0, sin(id)) b",
        "IF(id % 4 = 0, NULL, b + a) c",
        "id d",
    )
    pairs = [(x, y) for x in df.columns for y in df.columns if x < y]
    expected = df.toPandas().corr("spearman")
    for row in correlation.spearman_pairs(df, pairs).collect():
        assert row.rho == pytest.approx(expected.loc[row.feature_a, row.feature_b])
