"""Test exact KNN imputation of wide tables against a brute-force search over all donors."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml import PipelineModel

from tablewright import runtime
from tablewright.ml import imputation
from tablewright.ml.imputation import KnnImputer
from tablewright.ml.training import load_model, save_model
from tablewright.operators import blocks, gap_search
from tablewright.operators.gap_search import SKIP_SEARCH, DonorIndex
from tablewright.sources.outputs import OutputFolder

LOW_CARDINALITY_VALUES = st.sampled_from([np.nan, -3, 0, 1, 2, 50])


def rank_donors_by_distance(row, donors):
    """Return the indices of donors sharing a non-missing column with the row, nearest first."""
    squared_diffs = np.square(donors - row)
    overlap_counts = (squared_diffs >= 0).sum(axis=1)
    distances = np.nansum(squared_diffs, axis=1) / np.maximum(overlap_counts, 1)
    scale = 10 ** np.floor(np.log10(np.maximum(distances, 1e-200)))
    order = ((distances / scale).round(9) * scale).argsort(kind="stable")
    return order[overlap_counts[order] > 0]


def brute_force_impute(rows, donors):
    imputed = rows.copy()
    is_observed = ~np.isnan(donors.T)
    means = np.nansum(donors, axis=0) / np.maximum(is_observed.sum(axis=1), 1)
    for row, imputed_row in zip(rows, imputed):
        order = rank_donors_by_distance(row, donors)
        for column in np.flatnonzero(np.isnan(row)):
            donor_values = donors[order[is_observed[column, order]][:3], column]
            imputed_row[column] = (
                donor_values.mean() if len(donor_values) else means[column]
            )
    return imputed


def make_rows_with_missing_values(n_rows, n_cols):
    """Generate mixed-scale data with random and block-wise NaNs, a sparse column and duplicates."""
    rng = np.random.default_rng(n_cols)
    values = (rng.normal(size=(n_rows, n_cols)) * np.geomspace(1e5, 1, n_cols)).round()
    values[rng.random(values.shape) < 0.01] = np.nan
    values[rng.random(n_rows) < 0.5, n_cols // 2 : -2] = np.nan
    values[rng.random(n_rows) < 0.999, -1] = np.nan
    values[1], values[2, 1:], values[3, :-2], values[4, -2] = [np.nan] * 4
    values[4::3] = values[4]
    return values


def to_dataframe(spark, values):
    pdf = pd.DataFrame(values).add_prefix("x")
    return spark.createDataFrame(pdf.assign(id=pdf.index)), list(pdf)


@settings(deadline=None, max_examples=60)
@given(arrays(float, (60, 4), elements=LOW_CARDINALITY_VALUES, fill=st.nothing()))
def test_pruning_never_drops_a_nearest_donor(values):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(gap_search, "CELL_DONORS", 4)
        max_distances = np.where(np.isnan(values), np.inf, SKIP_SEARCH)
        donor_index = DonorIndex(values, 3)
    indices, distances = donor_index.nearest(values, max_distances)
    for row, column in np.argwhere(np.isnan(values)):
        order = rank_donors_by_distance(values[row], values)
        actual = donor_index.donors[
            indices[row, column][distances[row, column] < np.inf]
        ]
        np.testing.assert_array_equal(
            actual, values[order[~np.isnan(values[order, column])][:3]]
        )


@pytest.mark.parametrize("width", [16, 29])
def test_broadcast_and_blocked_imputers_match_brute_force(
    spark, width, monkeypatch, tmp_path
):
    values = make_rows_with_missing_values(21_000, width)
    output = OutputFolder(spark, tmp_path)
    df, cols = to_dataframe(spark, values)
    broadcast = KnnImputer.learn(df, cols, key="id")
    monkeypatch.setattr(imputation, "SHARED_VALUES", 4_000 * width)
    monkeypatch.setattr(blocks, "MOST_BLOCK_ROWS", 256)
    save_model(PipelineModel([KnnImputer.learn(df, cols, key="id")]), output, "filler")
    (blocked,) = load_model(output, "filler").stages
    broadcast_out, blocked_out = (
        imputer.transform(df)
        .toPandas()
        .sort_values("id")[imputer.filled_names]
        .to_numpy()
        for imputer in (broadcast, blocked)
    )
    np.testing.assert_allclose(broadcast_out, blocked_out, rtol=1e-12, atol=1e-9)
    np.testing.assert_allclose(
        blocked_out[:500], brute_force_impute(values[:500], values), atol=1e-9
    )
    block_count = blocked.tables["blocks"].count()
    assert block_count > 50 and blocked.visits(df).count() < 14_000 * block_count / 2


def test_imputed_values_above_broadcast_limit_are_joined_back(spark, monkeypatch):
    monkeypatch.setattr(imputation, "SHARED_VALUES", 600)
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 0)
    df, cols = to_dataframe(spark, values := make_rows_with_missing_values(300, 6))
    imputer = KnnImputer.learn(df, cols, key="id")
    actual = imputer.transform(df).toPandas().sort_values("id")[imputer.filled_names]
    np.testing.assert_allclose(actual, brute_force_impute(values, values), atol=1e-9)


def test_imputes_with_too_few_or_no_donors(spark):
    values = np.array(
        [[0.1, 5, np.nan], [0.1, np.nan, np.nan], [0.1, 8, np.nan], [np.nan] * 3]
    )
    df, cols = to_dataframe(spark, values)
    cases = [(df, [[0.1, 6.5, 0]] * 2), (df.limit(0), [[0.1, 0, 0], [0] * 3])]
    for donors_df, expected in cases:
        imputer = KnnImputer.learn(donors_df, cols, key="id")
        actual = (
            imputer.transform(df)
            .where("id % 2 = 1")
            .sort("id")
            .select(imputer.filled_names)
        )
        assert list(map(list, actual.collect())) == expected


def test_search_prunes_most_donors_even_far_from_origin(monkeypatch):
    values = 1e9 + np.random.default_rng(0).normal(size=(4_000, 12))
    values[::8, -1], rows = np.nan, values[:800:8]
    distance_fn = gap_search.gap_distances
    results = []
    monkeypatch.setattr(
        gap_search,
        "gap_distances",
        lambda *args: results.append(distance_fn(*args)) or results[-1],
    )
    indices, _ = DonorIndex(values, 3).nearest(
        rows, np.where(np.isnan(rows), np.inf, SKIP_SEARCH)
    )
    orders = (rank_donors_by_distance(row, values) for row in rows)
    np.testing.assert_array_equal(
        indices[:, -1], [order[order % 8 > 0][:3] for order in orders]
    )
    assert sum(distances.size for distances in results) < len(rows) * len(values) / 20


def test_block_probe_emits_at_most_one_row_for_all_missing_columns(spark, monkeypatch):
    monkeypatch.setattr(imputation, "SHARED_VALUES", 600)
    df, cols = to_dataframe(spark, make_rows_with_missing_values(300, 16))
    imputer = KnnImputer.learn(df, cols, key="id")
    n_rows, n_candidates = (
        imputer.offers(df).selectExpr("count(*)", "sum(size(offers))").first()
    )
    assert n_rows <= imputer.visits(df).count() and n_candidates > 10 * n_rows


def test_plan_constraints_do_not_grow_exponentially_with_derived_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(imputation, "SHARED_VALUES", 600)
    df, cols = to_dataframe(spark, values := make_rows_with_missing_values(300, 10))
    imputer = KnnImputer.learn(df, cols, key="id")
    constraint_counts = []

    def count_constraints_and_materialize(input_df):
        plans = [input_df._jdf.queryExecution().optimizedPlan()]
        for plan in plans:
            constraint_counts.append(plan.constraints().size())
            plans += map(plan.children().apply, range(plan.children().size()))
        return runtime.materialize(input_df)

    monkeypatch.setattr(imputation, "materialize", count_constraints_and_materialize)
    halved_df = runtime.materialize(df).selectExpr(
        "id", *[f"{col} / 2 AS {col}" for col in cols]
    )
    actual = (
        imputer.transform(halved_df).toPandas().sort_values("id")[imputer.filled_names]
    )
    np.testing.assert_allclose(
        actual, brute_force_impute(values / 2, values), atol=1e-9
    )
    assert max(constraint_counts) < 100


def test_only_rows_near_a_boundary_probe_other_blocks(spark, monkeypatch):
    rng = np.random.default_rng(0)
    donors = rng.random((2_000, 4)) * [1e4, 1e3, 1, 1]
    donors[:, 2:][rng.random((2_000, 2)) < 0.4] = np.nan
    values = donors[:600] + rng.normal(size=(600, 4))
    values[:5, 0], values[5], donors[-10:, 0] = [np.nan] * 3
    monkeypatch.setattr(imputation, "SHARED_VALUES", 2_000)
    monkeypatch.setattr(blocks, "MOST_BLOCK_ROWS", 512)
    imputer = KnnImputer.learn(*to_dataframe(spark, donors), key="id")
    visits_fn, probes = KnnImputer.visits, []
    monkeypatch.setattr(
        KnnImputer, "visits", lambda *a: probes.append(visits_fn(*a)) or probes[-1]
    )
    actual = (
        imputer.transform(to_dataframe(spark, values)[0]).toPandas().sort_values("id")
    )
    np.testing.assert_allclose(
        actual[imputer.filled_names], brute_force_impute(values, donors)
    )
    assert (
        0
        < probes[0].select("_spot").distinct().count()
        < np.isnan(values).any(axis=1).sum() / 4
    )


def test_cells_stay_narrow_with_extreme_sentinel_value():
    rng = np.random.default_rng(0)
    donors = rng.random((8_000, 2)) * [1, 1_000]
    donors[::6, 0] = 365_243
    layout = gap_search.build_donor_layout(donors, 1.0, 500)
    cells = pd.DataFrame(donors).groupby(
        layout.locate(0, donors, np.zeros(len(donors)))
    )
    assert (cells.max() - cells.min()).max(axis=None) < 400
