"""Least-squares inference, collinearity checks and residual diagnostics."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.tails import t_test_p_value
from tablewright.operators.linear_summary import (
    RANK_TOLERANCE,
    LinearFit,
    LinearSummary,
    solve_least_squares,
    summarise,
)
from tablewright.operators.quantiles import exact_quantiles
from tablewright.runtime import collect_single_row, create_small_dataframe

CONSTANT_TERM = "const"

_TERM_SCHEMA = """
    feature_count int, term string, coefficient double, std_error double, row_count bigint,
    residual_squares double, total_squares double, condition_number double
"""
_VIF_SCHEMA = (
    "round_no int, feature string, row_count bigint, vif double, dropped boolean"
)


def _build_term_rows(summary: LinearSummary, fit: LinearFit) -> list[tuple]:
    num_rows = summary.count
    num_features = len(fit.features)
    _, singular_values, vt = np.linalg.svd(
        summary.standardised(fit.features), full_matrices=False
    )
    total_ss = summary.total_squares(fit.target)
    residual_ss = min(summary.squared_error(fit), total_ss)
    unscaled_variances = np.append(
        1 / num_rows, np.square(vt.T / singular_values).sum(axis=1)
    )
    std_errors = np.sqrt(
        unscaled_variances * residual_ss / (num_rows - num_features - 1)
    )
    slopes = fit.coefficients * summary.scales(fit.features)
    coefficients = np.append(summary.means([fit.target]), slopes)
    design_singular_values = np.append(singular_values, math.sqrt(num_rows))
    condition_number = float(
        design_singular_values.max() / design_singular_values.min()
    )
    terms = zip(
        [CONSTANT_TERM, *fit.features], coefficients.tolist(), std_errors.tolist()
    )
    return [
        (num_features, *term, num_rows, residual_ss, total_ss, condition_number)
        for term in terms
    ]


def build_inference_table(
    spark: SparkSession, summary: LinearSummary, fits: Sequence[LinearFit]
) -> DataFrame:
    """Return one row per fit and term, on standardised features, with goodness-of-fit statistics.

    Fits are identified by ``feature_count``. Fits without a unique solution or without residual
    degrees of freedom are omitted.
    """
    valid_fits = [
        fit for fit in fits if fit.is_unique and summary.count > len(fit.features) + 1
    ]
    rows = [row for fit in valid_fits for row in _build_term_rows(summary, fit)]
    num_rows = F.col("row_count")
    num_features = F.col("feature_count")
    residual_ss = F.col("residual_squares")
    total_ss = F.col("total_squares")
    residual_dof = num_rows - num_features - 1
    unexplained_ratio = F.try_divide(residual_ss, total_ss)
    return create_small_dataframe(spark, rows, _TERM_SCHEMA).select(
        "feature_count",
        "term",
        "coefficient",
        "std_error",
        t_test_p_value(F.try_divide("coefficient", "std_error"), residual_dof).alias(
            "p_value"
        ),
        "row_count",
        (1 - unexplained_ratio).alias("r2"),
        (1 - unexplained_ratio * (num_rows - 1) / residual_dof).alias("adjusted_r2"),
        F.try_divide(
            (total_ss - residual_ss) / num_features, residual_ss / residual_dof
        ).alias("f_value"),
        (
            num_rows * (F.log(2 * math.pi * residual_ss / num_rows) + 1)
            + 2 * (num_features + 1)
        ).alias("aic"),
        "condition_number",
    )


def compute_vif(
    summary: LinearSummary, intercept: bool = False
) -> dict[str, float | None]:
    """Compute each column's variance inflation factor, or None if it is perfectly collinear."""
    get_columns = summary.centred if intercept else summary.uncentred
    vifs = {}
    for name in summary.names:
        response = get_columns([name])[:, 0]
        predictors = get_columns([other for other in summary.names if other != name])
        residual = response - predictors @ solve_least_squares(predictors, response)[0]
        total_ss = float(response @ response)
        residual_ss = float(residual @ residual)
        vifs[name] = (
            total_ss / residual_ss
            if residual_ss > RANK_TOLERANCE**2 * total_ss
            else None
        )
    return vifs


def prune_by_vif(
    df: DataFrame,
    features: Sequence[str],
    protected: Collection[str] = (),
    thresholds: Sequence[float] = (10,),
) -> DataFrame:
    """For each VIF threshold, drop all unprotected features above it at once and recompute.

    Each round uses the rows that are complete in the remaining features. Returns a report with one
    row per round and feature.
    """
    report_rows = []
    for round_no, threshold in enumerate([*thresholds, None]):
        if not features:
            break
        summary = summarise(df, features)
        features = []
        for name, vif in compute_vif(summary).items():
            exceeds_threshold = threshold is not None and (
                vif is None or vif > threshold
            )
            is_dropped = exceeds_threshold and name not in protected
            report_rows.append((round_no, name, summary.count, vif, is_dropped))
            if not is_dropped:
                features.append(name)
    return create_small_dataframe(df.sparkSession, report_rows, _VIF_SCHEMA)


def profile_residuals(predictions_df: DataFrame, num_bins: int = 20) -> DataFrame:
    """Summarise ``residual`` and ``actual`` over equal-width bins of ``predicted``."""
    min_pred, max_pred = collect_single_row(
        predictions_df.agg(F.min("predicted"), F.max("predicted"))
    )
    if min_pred == max_pred:
        predictions_df = predictions_df.filter(F.lit(False))
        min_pred = 0.0
        max_pred = 1.0
    bin_id = F.floor((F.col("predicted") - min_pred) / (max_pred - min_pred) * num_bins)
    binned_df = predictions_df.withColumn(
        "bin_no", F.least(bin_id, F.lit(num_bins - 1)).cast("int")
    )
    moments_df = binned_df.groupBy("bin_no").agg(
        F.count("*").alias("row_count"),
        *[
            F.avg(name).alias(f"mean_{name}")
            for name in ("predicted", "actual", "residual")
        ],
        F.stddev_samp("residual").alias("std_residual"),
    )
    probabilities = {"residual_p05": 0.05, "residual_p50": 0.5, "residual_p95": 0.95}
    residuals_df = binned_df.selectExpr("bin_no", "residual AS value")
    return moments_df.join(
        exact_quantiles(residuals_df, ["bin_no"], probabilities), "bin_no"
    )
