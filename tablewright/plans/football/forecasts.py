"""Out-of-sample forecasts of match goals and results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal
from tablewright.functions.numeric import finite
from tablewright.functions.text import level_index
from tablewright.ml.ensembles import Bagging, OneAgainstRest
from tablewright.ml.learners import Baseline, Boosted, Logistic, Tree
from tablewright.ml.logit import LogitSpec, LogitTable
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.validation import Candidate, CrossValidation
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.linear_summary import summarise
from tablewright.operators.metrics import argmax_probability, regression_scores
from tablewright.operators.reshaping import union_all, union_tagged
from tablewright.operators.rollups import share_where
from tablewright.plans import job
from tablewright.plans.football.events import MATCH_KEY, SIDES
from tablewright.plans.football.features import (
    LINEUP_MEASURES,
    matches_with_lineups,
    aggregate_lineup_ratings,
    read_matches_and_players,
    join_match_outcomes,
)
from tablewright.plans.football.history import compute_recent_form, summarise_seasons
from tablewright.plans.football.inference import OVERALL_RATINGS, RESULTS
from tablewright.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    collect_single_row,
    parallel_map,
)
from tablewright.sources.outputs import OutputFolder

FORECAST_FEATURES = (
    *[f"{side}_team_goal_diff_season" for side in SIDES],
    *OVERALL_RATINGS,
)
LINEUP_TASK = Task((MATCH_KEY,), "home_winner", FeatureRoles(LINEUP_MEASURES), RESULTS)
RESULT_CLASSIFIERS = {
    "majority": Baseline(),
    "logistic": Logistic(),
    "tree": Tree(min_leaf=20, max_depth=4),
}
RESULT_ENSEMBLES = {
    "bagged_logistic": Bagging(Logistic()),
    "boosted": OneAgainstRest(Boosted()),
}
# Maps each home team result to its decimal odds column.
RESULT_ODDS = {"Win": "odds_home", "Draw": "odds_draw", "Loss": "odds_away"}

_ACCURACY_PREDICTION_COLUMNS = {
    "accuracy": "predicted",
    "majority_class_accuracy": "majority",
}
_MAX_SEASONS = 1_000


def _get_complete_matches(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return the matches that have all forecast features, with their outcomes."""
    feature_tables = run_in_parallel(
        lambda: compute_recent_form(
            matches, summarise_seasons(matches, ["goal_diff"]), ["goal_diff"]
        ),
        lambda: aggregate_lineup_ratings(matches, players),
    )
    return materialize(
        drop_incomplete_rows(
            join_match_outcomes(matches, feature_tables), FORECAST_FEATURES
        )
    )


def _split_by_latest_season(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split matches with complete features into train (earlier seasons) and test (latest)."""
    matches, players = read_matches_and_players(spark, data_dir)
    complete_df, (latest_season,) = run_in_parallel(
        lambda: _get_complete_matches(matches, players),
        lambda: collect_single_row(matches.agg(F.max("season"))),
    )
    is_latest = F.col("season") == F.lit(latest_season)
    return complete_df.filter(~is_latest), complete_df.filter(is_latest)


def _forecast_results(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a logistic model and predict result probabilities; empty if ``train_df`` is empty."""
    class_counts = dict(train_df.groupBy("home_winner").count().collect())
    classes = sorted(class_counts) or list(RESULTS)
    labelled_df = train_df.withColumn("label", level_index("home_winner", classes))
    logit_table = LogitTable(labelled_df, FORECAST_FEATURES, len(classes))
    (fit,) = logit_table.fit([LogitSpec(FORECAST_FEATURES, penalty=1.0)])

    def get_probability(result: str) -> Column:
        return (
            F.get("probabilities", classes.index(result))
            if result in classes
            else F.lit(0.0)
        )

    return (
        test_df.filter(F.lit(bool(class_counts)))
        .withColumn("probabilities", fit.probabilities())
        .select(
            MATCH_KEY,
            "season",
            F.lit(sum(class_counts.values())).cast("long").alias("training_count"),
            "home_winner",
            *[
                get_probability(result).alias(f"p_{result.lower()}")
                for result in RESULT_ODDS
            ],
            F.get(F.lit(classes), argmax_probability()).alias("predicted"),
            F.lit(max(classes, key=lambda label: class_counts.get(label, 0))).alias(
                "majority"
            ),
        )
    )


def _accuracy_columns(prediction_columns: Mapping[str, str]) -> list[Column]:
    actual = F.col("home_winner")
    return [
        share_where(actual == F.col(column)).alias(name)
        for name, column in prediction_columns.items()
    ]


def _get_prior_season_ratings(players: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """For each given season, return every player's ratings from their latest prior season."""
    player_window = Window.partitionBy("player_api_id").orderBy("season")
    player_seasons = players.select("player_api_id", "season").distinct()
    validity_intervals = player_seasons.withColumn(
        "until", F.lead("season").over(player_window)
    )
    effective_seasons = F.filter(
        array_literal(seasons, "string"),
        lambda season: (season > F.col("season"))
        & (season <= F.coalesce("until", season)),
    )
    return players.join(validity_intervals, ["player_api_id", "season"]).withColumn(
        "season", F.explode(effective_seasons)
    )


@job
def match_goals_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each side's goals in the latest season; null if the OLS fit is not unique."""
    train_df, test_df = _split_by_latest_season(spark, data_dir)
    goal_columns = {side: f"{side}_team_goal" for side in SIDES}
    summary = summarise(train_df, [*FORECAST_FEATURES, *goal_columns.values()])
    fits = {
        side: summary.ordinary_fit(FORECAST_FEATURES, goal_columns[side])
        for side in SIDES
    }
    predicted_goals = {
        side: F.when(F.lit(fit.is_unique), fit.prediction())
        for side, fit in fits.items()
    }
    predictions_by_side = {
        side: test_df.select(
            F.col(goal_columns[side]).alias("label"),
            predicted_goals[side].alias("predicted"),
        )
        for side in SIDES
    }
    scores = regression_scores(union_tagged(predictions_by_side, "side"), ["side"])
    OutputFolder(spark, output_dir).report("goal_forecast_scores", scores)
    forecast_columns = [
        predicted_goals[side].alias(f"predicted_{side}_goals") for side in SIDES
    ]
    return test_df.select(MATCH_KEY, *goal_columns.values(), *forecast_columns)


@job
def match_result_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict match results and home win, draw and loss probabilities for the latest season."""
    forecasts = _forecast_results(*_split_by_latest_season(spark, data_dir))
    scores = forecasts.agg(*_accuracy_columns(_ACCURACY_PREDICTION_COLUMNS))
    OutputFolder(spark, output_dir).report("result_forecast_scores", scores)
    return forecasts.drop("season", "training_count", "majority")


@job
def match_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a walk-forward backtest and compare it with the bookmaker's implied probabilities.

    Each season is forecast from earlier results and ratings only. A report gives the per-season
    accuracy of the model, majority class and bookmaker's favourite on matches with valid odds.
    """
    matches, players = read_matches_and_players(spark, data_dir)
    season_rows = collect_bounded(
        matches.select("season").distinct(), _MAX_SEASONS, "seasons"
    )
    seasons = sorted(row.season for row in season_rows) or [""]
    season = F.col("season")
    complete_df = _get_complete_matches(
        matches, _get_prior_season_ratings(players, seasons)
    )
    season_forecasts = parallel_map(
        lambda test_season: _forecast_results(
            complete_df.filter(season < test_season),
            complete_df.filter(season == test_season),
        ),
        seasons,
    )
    inverse_odds = [
        F.when(finite(odds) > 0, 1 / F.col(odds)) for odds in RESULT_ODDS.values()
    ]
    implied_probabilities = {
        f"book_{result.lower()}": inverse / sum(inverse_odds)
        for result, inverse in zip(RESULT_ODDS, inverse_odds)
    }
    forecasts = union_all(season_forecasts).join(
        matches.withColumns(implied_probabilities).select(
            MATCH_KEY, *implied_probabilities
        ),
        MATCH_KEY,
    )

    valid_odds_df = forecasts.dropna(subset=list(implied_probabilities)).withColumn(
        "book", F.array(*implied_probabilities)
    )
    evaluation_df = valid_odds_df.withColumn(
        "favourite", F.get(F.lit(list(RESULT_ODDS)), argmax_probability("book"))
    )
    accuracy_exprs = _accuracy_columns(
        {**_ACCURACY_PREDICTION_COLUMNS, "bookmaker_accuracy": "favourite"}
    )
    season_scores = evaluation_df.groupBy("season").agg(
        F.count("*").alias("matches"), *accuracy_exprs
    )
    OutputFolder(spark, output_dir).report("backtest_scores", season_scores)
    return forecasts.drop("majority")


@job
def result_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    repeats: int = 1,
    ensembles: bool = False,
) -> DataFrame:
    """Cross-validate result classifiers on line-up features alone, using all multiclass metrics.

    Returns one row per model, stratified fold and metric, with the mean and standard deviation
    across folds. ``ensembles`` adds bagged logistic models and boosted trees at much higher cost.
    """
    learners = {**RESULT_CLASSIFIERS, **(RESULT_ENSEMBLES if ensembles else {})}
    matches = materialize(LINEUP_TASK.labelled(matches_with_lineups(spark, data_dir)))
    validation = CrossValidation(matches, LINEUP_TASK, folds, repeats)
    candidates = {name: Candidate(learner) for name, learner in learners.items()}
    return validation.score_table(materialize(validation.predictions(candidates)))
