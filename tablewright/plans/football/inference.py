"""Regression inference and recursive feature elimination (RFE) for match goals and results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.tails import SIGNIFICANCE_LEVEL
from tablewright.functions.text import level_index
from tablewright.ml import selection
from tablewright.ml.logit import (
    LogitTable,
    compute_logit_inference,
    null_log_likelihood,
)
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.linear_summary import summarise
from tablewright.operators.regression import CONSTANT_TERM, build_inference_table
from tablewright.plans import job
from tablewright.plans.football.events import MATCH_KEY
from tablewright.plans.football.features import (
    LINEUP_MEASURES,
    build_feature_groups,
    matches_with_lineups,
    read_matches_and_players,
    join_match_outcomes,
)
from tablewright.plans.football.history import summarise_seasons
from tablewright.runtime import materialize, parallel_map, create_small_dataframe

GOALS = "home_team_goal"
# The first result is the reference class.
RESULTS = ("Draw", "Loss", "Win")
OVERALL_RATINGS = ("home_overall_rating", "away_overall_rating")
MIN_ROWS_PER_BLOCK = 50

_STEP_SCHEMA = "feature_count int, features string, removed_next string"
_BLOCK_SCHEMA = """
    block string, feature string, sample_size bigint, selected boolean, elimination_rank int,
    mean_score double, std_score double
"""


def _build_result_logit_table(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> LogitTable:
    matches = drop_incomplete_rows(matches_with_lineups(spark, data_dir), features)
    label = level_index("home_winner", RESULTS).alias("label")
    return LogitTable(
        materialize(matches.select(label, *features)), features, len(RESULTS)
    )


def _build_elimination_steps(path: Sequence[Sequence[str]]) -> list[tuple]:
    removed_features = selection.removed_next(path)
    return [
        (len(features), ",".join(sorted(features)), removed)
        for features, removed in zip(path, removed_features)
    ]


@job
def goals_ols_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress home goals on the eight standardised line-up features and return one row per term."""
    summary = summarise(
        matches_with_lineups(spark, data_dir), [*LINEUP_MEASURES, GOALS]
    )
    terms = build_inference_table(
        spark, summary, [summary.ordinary_fit(LINEUP_MEASURES, GOALS)]
    )
    significant_count = F.count_if(F.col("p_value") < SIGNIFICANCE_LEVEL)
    significant_per_fit = significant_count.over(
        Window.partitionBy("feature_count")
    ).cast("int")
    return terms.withColumn("significant_terms", significant_per_fit).drop(
        "feature_count"
    )


@job
def result_logit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multinomial logit of the result on both overall ratings, with draw as the reference."""
    return compute_logit_inference(
        _build_result_logit_table(spark, data_dir, OVERALL_RATINGS), RESULTS
    )


@job
def goals_rfe_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the goals model's fit statistics at each RFE step over the line-up features."""
    summary = summarise(
        matches_with_lineups(spark, data_dir), [*LINEUP_MEASURES, GOALS]
    )
    fits = selection.least_squares_path(summary, LINEUP_MEASURES, GOALS)
    if not fits[0].is_unique or summary.count <= len(LINEUP_MEASURES) + 1:
        fits = []
    is_significant = (F.col("p_value") < SIGNIFICANCE_LEVEL) & (
        F.col("term") != CONSTANT_TERM
    )
    fit_stats = (
        build_inference_table(spark, summary, fits)
        .groupBy("feature_count", "row_count", "r2", "adjusted_r2", "f_value", "aic")
        .agg(F.count_if(is_significant).cast("int").alias("significant_features"))
    )
    steps = create_small_dataframe(
        spark, _build_elimination_steps([fit.features for fit in fits]), _STEP_SCHEMA
    )
    return steps.join(fit_stats, "feature_count")


@job
def result_rfe_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result model's log-likelihood at each RFE step over the line-up features."""
    table = _build_result_logit_table(spark, data_dir, LINEUP_MEASURES)
    class_sizes = table.class_sizes()
    path = selection.logit_path(table) if all(class_sizes) else []
    rows = [
        (*step, fit.log_likelihood if fit.converged else None)
        for step, (_, fit) in zip(
            _build_elimination_steps([features for features, _ in path]), path
        )
    ]
    log_likelihood = F.col("log_likelihood")
    coefficient_count = (len(RESULTS) - 1) * (F.col("feature_count") + 1)
    return create_small_dataframe(
        spark, rows, f"{_STEP_SCHEMA}, log_likelihood double"
    ).withColumns(
        {
            "pseudo_r2": 1
            - F.try_divide(log_likelihood, F.lit(null_log_likelihood(class_sizes))),
            "aic": 2 * coefficient_count - 2 * log_likelihood,
        }
    )


@job
def block_rfecv(
    spark: SparkSession, data_dir: str, folds: int = 5, repeats: int = 100
) -> DataFrame:
    """Run cross-validated RFE for home goals on each feature block, using its complete rows."""
    matches, players = read_matches_and_players(spark, data_dir)
    blocks = build_feature_groups(matches, players, summarise_seasons(matches))

    def select_features(block: str) -> list[tuple]:
        block_df = join_match_outcomes(matches, [blocks[block]])
        features = blocks[block].drop(MATCH_KEY).columns
        path = selection.eliminate_with_least_squares(
            block_df, [MATCH_KEY], features, GOALS, folds, repeats
        )
        if path.row_count < MIN_ROWS_PER_BLOCK:
            return [
                (block, name, path.row_count, None, None, None, None)
                for name in features
            ]
        scores = (path.mean(path.best_size), path.deviation(path.best_size))
        ranks = path.ranks().items()
        return [
            (block, name, path.row_count, rank == 1, rank, *scores)
            for name, rank in ranks
        ]

    rows = [
        row
        for block_rows in parallel_map(select_features, blocks)
        for row in block_rows
    ]
    return create_small_dataframe(spark, rows, _BLOCK_SCHEMA)
