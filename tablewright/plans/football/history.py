"""Compute team season statistics and match features based on previous seasons.

Lookbacks use an equi-join through a small lookup table that maps each season to the preceding
ones, which avoids a self-join on matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import safe_ratio
from tablewright.operators.lookups import join_lookup
from tablewright.plans import job
from tablewright.plans.football.events import (
    EVENT_MEASURES,
    MATCH_KEY,
    SIDES,
    with_event_counts,
)
from tablewright.runtime import broadcast_if_small
from tablewright.sources.tables import read_raw

MEASURES = ("win", "draw", "loss", "goals", "goal_diff", *EVENT_MEASURES)
FORM_SEASONS = 2
HEAD_TO_HEAD_SEASONS = 5

_FIXTURE_KEY = ["country", "season", "home_team_api_id", "away_team_api_id"]


def _team_match_struct_sql(side: str, opponent: str, measures: Sequence[str]) -> str:
    """Build a SQL struct expression of a match's measures from one team's perspective."""
    goals_for = f"{side}_team_goal"
    goals_against = f"{opponent}_team_goal"
    measure_exprs = {
        "win": f"{goals_for} > {goals_against}",
        "draw": f"{goals_for} = {goals_against}",
        "loss": f"{goals_for} < {goals_against}",
        "goals": goals_for,
        "goal_diff": f"{goals_for} - {goals_against}",
        **{event_type: f"{event_type}_{side}" for event_type in EVENT_MEASURES},
    }
    fields_sql = ", ".join(
        f"double({measure_exprs[name]}) AS `{name}`" for name in measures
    )
    return f"struct({side}_team_api_id AS team_api_id, '{side}' AS side, {fields_sql})"


def summarise_seasons(
    matches: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Aggregate by team and season, parsing the XML only if an event measure is requested."""
    measures = list(dict.fromkeys([*measures, "goals"]))
    if set(measures) & set(EVENT_MEASURES):
        matches = with_event_counts(matches)
    team_structs = ", ".join(
        _team_match_struct_sql(*pair, measures) for pair in (SIDES, SIDES[::-1])
    )
    team_seasons = (
        matches.selectExpr("season", f"inline(array({team_structs}))")
        .groupBy("team_api_id", "season")
        .agg(
            *[F.expr(f"count_if(side = '{side}') AS {side}_matches") for side in SIDES],
            *[
                F.expr(f"avg(IF(side = '{side}', `{name}`, NULL)) AS {side}_{name}")
                for side in SIDES
                for name in measures
            ],
        )
    )
    return team_seasons.select(
        "*",
        *[
            F.expr(f"(home_{name} + away_{name}) / 2 AS total_{name}")
            for name in measures
        ],
        safe_ratio("home_goals", "away_goals").alias("home_advantage"),
        safe_ratio("away_goals", "home_goals").alias("away_disadvantage"),
    )


def get_previous_seasons(matches: DataFrame, lookback: int) -> DataFrame:
    """Map each ``country`` and ``season`` to up to ``lookback`` preceding seasons, one per row."""
    lookback_window = (
        Window.partitionBy("country").orderBy("season").rowsBetween(-lookback, -1)
    )
    seasons = matches.select("country", "season").distinct()
    lookback_df = seasons.withColumn(
        "earlier", F.collect_list("season").over(lookback_window)
    )
    return broadcast_if_small(lookback_df.withColumn("earlier", F.explode("earlier")))


def compute_recent_form(
    matches: DataFrame,
    team_seasons: DataFrame,
    measures: Sequence[str] = MEASURES,
    seasons: int = FORM_SEASONS,
) -> DataFrame:
    """For each match, average both teams' statistics over their country's previous seasons."""
    stat_columns = [f"total_{name}" for name in measures] + ["home_advantage"]
    prior_stats = team_seasons.select(
        "team_api_id", F.col("season").alias("earlier"), *stat_columns
    )
    team_structs = ", ".join(
        f"struct('{side}' AS side, {side}_team_api_id AS team_api_id)" for side in SIDES
    )
    column_specs = [
        (side, f"total_{name}", f"team_{name}") for side in SIDES for name in measures
    ]
    column_specs += [(side, "home_advantage", "home_advantage_goals") for side in SIDES]
    match_teams = matches.selectExpr(
        MATCH_KEY, "country", "season", f"inline(array({team_structs}))"
    )
    lookback_df = match_teams.join(
        get_previous_seasons(matches, seasons), ["country", "season"], "left"
    )
    return (
        join_lookup(lookback_df, prior_stats, ["team_api_id", "earlier"])
        .groupBy(MATCH_KEY)
        .agg(
            *[
                F.expr(
                    f"avg(IF(side = '{side}', {column}, NULL)) AS {side}_{alias}_season"
                )
                for side, column, alias in column_specs
            ]
        )
    )


def compute_head_to_head(
    matches: DataFrame, seasons: int = HEAD_TO_HEAD_SEASONS
) -> DataFrame:
    """For each match, average both teams' prior head-to-head goals, weighting venues equally."""
    prior_fixtures = matches.selectExpr(
        "country",
        "season AS earlier",
        """stack(2,
            true, home_team_api_id, away_team_api_id, home_team_goal, away_team_goal,
            false, away_team_api_id, home_team_api_id, away_team_goal, home_team_goal
        ) AS (same_ground, home_team_api_id, away_team_api_id, home_goals, away_goals)""",
    )
    is_same_venue = F.col("same_ground")
    count_exprs = {
        "same_fixtures": F.count_if(is_same_venue),
        "reverse_fixtures": F.count_if(~is_same_venue),
    }
    goal_exprs = {
        f"{side}_team_goals_pairing": sum(
            F.avg(F.when(venue_filter, F.col(f"{side}_goals"))) / 2
            for venue_filter in (is_same_venue, ~is_same_venue)
        )
        for side in SIDES
    }
    fixture_stats = (
        prior_fixtures.join(
            get_previous_seasons(matches, seasons), ["country", "earlier"]
        )
        .groupBy(*_FIXTURE_KEY)
        .agg(*[expr.alias(name) for name, expr in (count_exprs | goal_exprs).items()])
    )
    joined_df = join_lookup(
        matches.select(MATCH_KEY, *_FIXTURE_KEY), fixture_stats, _FIXTURE_KEY
    )
    return joined_df.drop(*_FIXTURE_KEY).fillna(0, list(count_exprs))


@job
def team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's home, away and overall results, goals and events per season."""
    return summarise_seasons(read_raw(spark, data_dir, "football_matches"))


@job
def team_form(
    spark: SparkSession, data_dir: str, seasons: int = FORM_SEASONS
) -> DataFrame:
    """Compute both teams' form over the seasons preceding each match, excluding its own season."""
    matches = read_raw(spark, data_dir, "football_matches")
    return compute_recent_form(matches, summarise_seasons(matches), seasons=seasons)


@job
def head_to_head(
    spark: SparkSession, data_dir: str, seasons: int = HEAD_TO_HEAD_SEASONS
) -> DataFrame:
    """Compute both teams' mean head-to-head goals over the seasons preceding each match."""
    return compute_head_to_head(read_raw(spark, data_dir, "football_matches"), seasons)
