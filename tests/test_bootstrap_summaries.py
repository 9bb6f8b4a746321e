"""Test bootstrap summaries against explicitly resampled rows."""

import numpy as np
import pandas as pd
import pytest

from tablewright.functions.random import bootstrap_counts
from tablewright.operators import linear_summary
from tablewright.operators.linear_summary import summarise_bootstraps

FEATURES = ["x", "large", "yes", "no", "zero"]


def make_ill_conditioned_rows(count):
    """Generate rows with widely varying scales, collinear columns and a singleton category."""
    rng = np.random.default_rng(0)
    x, other, noise = rng.normal(size=(3, count))
    pdf = pd.DataFrame(
        {"x": x, "large": 1e9 + 1e6 * other, "yes": x > 0, "no": x <= 0, "zero": 0}
    )
    extra_columns = {
        "rare": pdf.index == 0,
        "y": x + other + noise,
        "draw": rng.random(count),
    }
    return pdf.assign(**extra_columns).astype(float)


@pytest.mark.parametrize("count", [40, 3_000])
def test_summaries_match_explicit_resampling(spark, count):
    pdf = make_ill_conditioned_rows(count)
    columns = [*FEATURES, "rare", "y"]
    summaries = summarise_bootstraps(spark.createDataFrame(pdf), columns, "draw", 12)
    for sample_index, actual in enumerate(summaries):
        sample = (
            pdf[columns]
            .to_numpy()
            .repeat(bootstrap_counts(pdf.draw.values, sample_index), axis=0)
        )
        assert actual.count == len(sample)
        np.testing.assert_array_equal(actual.least, sample.min(axis=0))
        np.testing.assert_array_equal(actual.greatest, sample.max(axis=0))
        expected = linear_summary.LinearSummary(
            tuple(columns), *linear_summary._summarise_rows(sample)
        )
        assert actual.independent(columns) == expected.independent(columns)
        fits = (
            summary.ridge_fits(columns[:-1], "y", [1.0])[0]
            for summary in (actual, expected)
        )
        fitted_params = ([fit.intercept, *fit.coefficients] for fit in fits)
        np.testing.assert_allclose(*fitted_params, rtol=1e-8, atol=1e-10)


def test_all_samples_share_one_qr_factorisation_per_batch(spark, monkeypatch):
    pdf = make_ill_conditioned_rows(1_000)
    original_qr = np.linalg.qr
    row_counts = []

    def fold_single_batch(df, columns, summarise, merge):
        return summarise(pdf[columns].to_numpy())

    def spy_qr(matrix, **options):
        row_counts.append(len(matrix))
        return original_qr(matrix, **options)

    monkeypatch.setattr(linear_summary, "fold_batches", fold_single_batch)
    monkeypatch.setattr(np.linalg, "qr", spy_qr)
    summarise_bootstraps(spark.createDataFrame(pdf), [*FEATURES, "y"], "draw", 20)
    assert [row_count for row_count in row_counts if row_count > 100] == [1_000]
