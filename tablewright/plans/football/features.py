"""Build line-up rating features and the modelling table with one row per match."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.lookups import join_lookup
from tablewright.operators.rollups import require_same_row_count, build_aggregates
from tablewright.plans import job
from tablewright.plans.football.events import (
    MATCH_KEY,
    SIDES,
    home_goal_difference,
    home_result,
)
from tablewright.plans.football.history import (
    get_previous_seasons,
    compute_head_to_head,
    compute_recent_form,
    summarise_seasons,
)
from tablewright.runtime import run_in_parallel
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw, read_table

LINEUP_SLOTS = range(1, 12)
AVERAGED_RATINGS = ("age_season", "overall_rating", "ball_control")
KEEPER_RATING = "gk_handling"
LINEUP_MEASURES = tuple(
    f"{side}_{rating}"
    for side in SIDES
    for rating in (*AVERAGED_RATINGS, KEEPER_RATING)
)


def _lineup_player_ids(side: str) -> Column:
    """Return a struct of the side and its distinct player ids before the first null slot."""
    slots = F.expr(
        f"array({', '.join(f'{side}_player_{slot}' for slot in LINEUP_SLOTS)}, NULL)"
    )
    prefix_length = (
        F.array_position(F.transform(slots, lambda player: player.isNull()), True) - 1
    )
    player_ids = F.array_distinct(F.slice(slots, 1, prefix_length.cast("int")))
    return F.struct(F.lit(side).alias("side"), player_ids.alias("players"))


def aggregate_lineup_ratings(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each side's mean ratings and maximum goalkeeper rating per match, for its season.

    Ratings are pre-aggregated by player and season to prevent join fan-out.
    """
    agg_spec = {
        **dict.fromkeys(AVERAGED_RATINGS, ("sum", "count")),
        KEEPER_RATING: ("max",),
    }
    ratings = players.groupBy("player_api_id", "season").agg(
        *build_aggregates(agg_spec)
    )
    agg_exprs = []
    for side in SIDES:
        side_filter = f"FILTER (WHERE side = '{side}')"
        agg_exprs += [
            f"try_divide(sum({name}_sum) {side_filter}, sum({name}_count) {side_filter}) AS {side}_{name}"
            for name in AVERAGED_RATINGS
        ]
        agg_exprs.append(
            f"max({KEEPER_RATING}_max) {side_filter} AS {side}_{KEEPER_RATING}"
        )
    lineups = matches.select(
        MATCH_KEY, "season", F.inline(F.array(*map(_lineup_player_ids, SIDES)))
    )
    player_id = F.explode_outer("players").alias("player_api_id")
    lineup_players = lineups.select(MATCH_KEY, "season", "side", player_id)
    lineup_ratings = join_lookup(lineup_players, ratings, ["player_api_id", "season"])
    return lineup_ratings.groupBy(MATCH_KEY).agg(*map(F.expr, agg_exprs))


def join_match_outcomes(
    matches: DataFrame, feature_tables: Iterable[DataFrame]
) -> DataFrame:
    """Left-join the per-match feature tables to each match's goals and result."""
    result_df = matches.select(
        MATCH_KEY,
        "country",
        "season",
        "home_team_goal",
        "away_team_goal",
        home_goal_difference().alias("home_goal_diff"),
        home_result().alias("home_winner"),
    )
    for features_df in feature_tables:
        result_df = result_df.join(features_df, MATCH_KEY, "left")
    return result_df


def build_feature_groups(
    matches: DataFrame, players: DataFrame, team_seasons: DataFrame
) -> dict[str, DataFrame]:
    """Build the form, head-to-head and line-up feature tables, each with one row per match."""
    form_df, head_to_head_df, lineup_df = run_in_parallel(
        lambda: compute_recent_form(matches, team_seasons),
        lambda: compute_head_to_head(matches).drop("same_fixtures", "reverse_fixtures"),
        lambda: aggregate_lineup_ratings(matches, players),
    )
    return {"form": form_df, "pairing": head_to_head_df, "lineup": lineup_df}


def read_matches_and_players(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``football_matches`` and ``player_seasons`` source tables."""
    matches = read_raw(spark, data_dir, "football_matches")
    return matches, read_table(spark, data_dir, "player_seasons")


def matches_with_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's goals and result joined with the ratings of both line-ups."""
    matches, players = read_matches_and_players(spark, data_dir)
    return join_match_outcomes(matches, [aggregate_lineup_ratings(matches, players)])


@job
def lineup_stats(
    spark: SparkSession, data_dir: str, previous_season: bool = False
) -> DataFrame:
    """Aggregate age, rating, ball control and goalkeeping for both line-ups of each match.

    Same-season ratings may postdate the match. Set ``previous_season`` to use the previous
    season's ratings and avoid this data leakage.
    """
    matches, players = read_matches_and_players(spark, data_dir)
    if previous_season:
        lookback_df = matches.join(
            get_previous_seasons(matches, 1), ["country", "season"], "left"
        )
        matches = lookback_df.withColumn("season", F.col("earlier"))
    return aggregate_lineup_ratings(matches, players)


@job
def match_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write team season statistics and the modelling table, preserving every match."""
    output = OutputFolder(spark, output_dir)
    matches, players = read_matches_and_players(spark, data_dir)
    team_seasons = output.table("team_season_stats", summarise_seasons(matches))
    feature_groups = build_feature_groups(matches, players, team_seasons)
    features_df = output.table(
        "match_features", join_match_outcomes(matches, feature_groups.values())
    )
    require_same_row_count(matches, features_df, "matches")
    return features_df
