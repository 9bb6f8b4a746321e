"""League and country statistics, and evaluation of bookmaker odds as match predictions."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even
from tablewright.functions.tails import SIGNIFICANCE_LEVEL, t_test_p_value
from tablewright.functions.text import level_index
from tablewright.operators import metrics
from tablewright.operators.ordering import with_running_totals
from tablewright.plans import job
from tablewright.plans.football.events import SIDES, home_goal_difference, home_result
from tablewright.runtime import materialize, create_small_dataframe
from tablewright.sources.tables import read_raw, read_table

# Maps each home team result to the column with the bookmaker's decimal odds.
ODDS_COLUMNS = {"Win": "odds_home", "Draw": "odds_draw", "Loss": "odds_away"}


@job
def league_goal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank leagues by goals per match, including country and league size. Ties share a rank."""
    matches = read_raw(spark, data_dir, "football_matches")
    league_keys = ["country", "league"]
    appearances = matches.select(
        *league_keys,
        F.explode(F.array("home_team_api_id", "away_team_api_id")).alias("team"),
    )
    team_counts = appearances.groupBy(*league_keys).agg(
        F.count_distinct("team").alias("team_count")
    )
    goals = F.sum("home_team_goal") + F.sum("away_team_goal")
    league_stats = materialize(
        matches.groupBy(*league_keys).agg(
            F.count("*").alias("match_count"),
            F.count_distinct("season").alias("season_count"),
            goals.alias("goals"),
            (goals / F.count("*")).alias("goals_per_match"),
            *[
                F.avg(f"{side}_team_goal").alias(f"{side}_goals_per_match")
                for side in SIDES
            ],
        )
    )
    rate_counts = league_stats.groupBy("goals_per_match").count()
    ranks = with_running_totals(
        rate_counts, [], [-F.col("goals_per_match")], ["count"]
    ).selectExpr("goals_per_match", "int(count_running - count + 1) AS goal_rank")
    league_columns = league_stats.columns[:4]
    goal_columns = league_stats.columns[4:]
    ranked = league_stats.join(team_counts, league_keys).join(ranks, "goals_per_match")
    return ranked.select(*league_columns, "team_count", *goal_columns, "goal_rank")


@job
def home_advantage_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired t-test of home versus away goals for each country."""
    goal_diff = home_goal_difference()
    match_count = F.count("*")
    outcomes = {
        "home_win": goal_diff > 0,
        "draw": goal_diff == 0,
        "away_win": goal_diff < 0,
    }
    by_country = read_raw(spark, data_dir, "football_matches").groupBy("country")
    return (
        by_country.agg(
            match_count.alias("match_count"),
            *[
                (F.count_if(condition) / match_count).alias(f"{name}_share")
                for name, condition in outcomes.items()
            ],
            F.avg(goal_diff).alias("mean_diff"),
            (F.stddev_samp(goal_diff) / F.sqrt(match_count)).alias("std_error"),
        )
        .withColumn("t_value", F.try_divide("mean_diff", "std_error"))
        .withColumn("p_value", t_test_p_value("t_value", F.col("match_count") - 1))
        .withColumn("significant", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def _read_matches_with_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = read_table(spark, data_dir, "football_matches")
    return matches.filter(" AND ".join(f"{name} > 0" for name in ODDS_COLUMNS.values()))


@job
def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 using the bookmaker's favourite as the prediction."""
    min_odds = F.least(*ODDS_COLUMNS.values())
    favourites = [
        F.when(F.col(name) == min_odds, result) for result, name in ODDS_COLUMNS.items()
    ]
    predictions = _read_matches_with_odds(spark, data_dir).select(
        home_result().alias("label"), F.coalesce(*favourites).alias("predicted")
    )
    class_pairs = create_small_dataframe(
        spark, product(ODDS_COLUMNS, ODDS_COLUMNS), "label string, predicted string"
    )
    return metrics.classification_report(
        metrics.confusion_counts(predictions, [], class_pairs)
    )


@job
def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute multiclass ROC AUC for the win, draw and loss probabilities implied by the odds."""
    inverse_odds = [1 / F.col(name) for name in ODDS_COLUMNS.values()]
    probabilities = F.array(
        *[round_half_even(value / sum(inverse_odds), 9) for value in inverse_odds]
    )
    predictions = _read_matches_with_odds(spark, data_dir).select(
        level_index(home_result(), list(ODDS_COLUMNS)).alias("label"),
        probabilities.alias("probabilities"),
    )
    return metrics.multiclass_auc(predictions, [], len(ODDS_COLUMNS)).selectExpr(
        """stack(4,
            'ovr', 'macro', row_count, roc_auc_ovr,
            'ovr', 'weighted', row_count, roc_auc_ovr_weighted,
            'ovo', 'macro', row_count, roc_auc_ovo,
            'ovo', 'weighted', row_count, roc_auc_ovo_weighted
        ) AS (scheme, average, match_count, auc)"""
    )
