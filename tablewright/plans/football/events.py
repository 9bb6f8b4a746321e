"""Derive match results and parse match events from XML columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import array_literal, make_unique_names
from tablewright.functions.xml import (
    count_matching_texts,
    mean_of_integer_texts,
    xml_records,
    xml_texts,
)
from tablewright.operators.categories import find_levels
from tablewright.operators.ordering import top_per_group
from tablewright.operators.reshaping import melt
from tablewright.plans import job
from tablewright.runtime import (
    broadcast_if_small,
    materialize,
    collect_single_row,
    repartition_if_underutilized,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw

MATCH_KEY = "match_api_id"
SIDES = ("home", "away")
COUNTED_EVENTS = ("shoton", "shotoff", "foulcommit", "card", "cross", "corner")
EVENT_MEASURES = (*COUNTED_EVENTS, "possession")
OWN_GOAL = "o"

_NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def home_goal_difference() -> Column:
    """Return home goals minus away goals."""
    return F.col("home_team_goal") - F.col("away_team_goal")


def home_result() -> Column:
    """Return ``Win``, ``Draw`` or ``Loss`` from the home team's perspective."""
    difference = home_goal_difference()
    return F.when(difference > 0, "Win").when(difference == 0, "Draw").otherwise("Loss")


def with_event_counts(matches: DataFrame) -> DataFrame:
    """Parse the XML once to add ``<measure>_home``, ``<measure>_away`` and ``<measure>_malformed``."""
    parsed_columns = {
        f"_{event_type}": xml_texts(f"{event_type}_xml", ["team"])
        for event_type in COUNTED_EVENTS
    }
    parsed_columns["_possession"] = xml_texts(
        "possession_xml", [f"{side}pos" for side in SIDES]
    )
    measures = {
        f"{event_type}_{side}": count_matching_texts(
            F.col(f"_{event_type}.team"), f"{side}_team_api_id"
        )
        for event_type in COUNTED_EVENTS
        for side in SIDES
    }
    for side in SIDES:
        measures[f"possession_{side}"] = mean_of_integer_texts(
            F.col(f"_possession.{side}pos")
        )
    for event_type in EVENT_MEASURES:
        measures[f"{event_type}_malformed"] = F.expr(
            f"_{event_type} IS NULL AND {event_type}_xml IS NOT NULL"
        )
    return (
        repartition_if_underutilized(matches, MATCH_KEY)
        .withColumns(parsed_columns)
        .withColumns(measures)
        .drop(*parsed_columns)
    )


@job
def match_event_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each side's shots, fouls, cards, crosses, corners and possession per match.

    A missing or malformed XML document yields null in that event's home and away columns.
    Malformed document counts are written to a report.
    """
    output = OutputFolder(spark, output_dir)
    measures = [
        f"{event_type}_{side}" for event_type in EVENT_MEASURES for side in SIDES
    ]
    malformed_flags = {
        f"{event_type}_xml": f"{event_type}_malformed" for event_type in EVENT_MEASURES
    }
    counts_df = with_event_counts(read_raw(spark, data_dir, "football_matches"))
    stored_df = output.table(
        "match_event_counts",
        counts_df.select(MATCH_KEY, *measures, *malformed_flags.values()),
    )
    malformed_counts = collect_single_row(
        stored_df.agg(*map(F.count_if, malformed_flags.values()))
    )
    output.report_counts(
        "malformed_documents", dict(zip(malformed_flags, malformed_counts))
    )
    return stored_df.select(MATCH_KEY, *measures)


@job
def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top scorers across all seasons, flagging those who lead their league."""
    matches = repartition_if_underutilized(
        read_raw(spark, data_dir, "football_matches"), MATCH_KEY
    )
    goal_records = xml_records("goal_xml", "value", ["player1", "team", "goal_type"])
    scorer = F.get("player1", 0)
    team = F.get("team", 0)
    goal_counts = (
        matches.select("league", F.inline_outer(goal_records))
        .filter(scorer.rlike(_NUMERIC_ID_PATTERN) & team.rlike(_NUMERIC_ID_PATTERN))
        .filter(~F.array_contains("goal_type", OWN_GOAL))
        .groupBy(
            "league",
            team.cast("long").alias("team_api_id"),
            scorer.cast("long").alias("player_api_id"),
        )
        .agg(F.count("*").alias("goals"))
    )
    team_top_scorers = materialize(
        top_per_group(goal_counts, ["league", "team_api_id"], [F.desc("goals")])
    )
    league_max_goals = team_top_scorers.groupBy("league").agg(
        F.max("goals").alias("record")
    )
    return team_top_scorers.join(broadcast_if_small(league_max_goals), "league").select(
        *goal_counts.columns, (F.col("goals") == F.col("record")).alias("league_top")
    )


@job
def missing_events_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count matches with a missing document for each XML column, country and season.

    The written report is pivoted to one column per season.
    """
    matches = read_raw(spark, data_dir, "football_matches")
    xml_columns = [name for name in matches.columns if name.endswith("_xml")]
    null_counts = materialize(
        matches.groupBy("country", "season").agg(
            F.count("*").alias("match_count"),
            *[F.count_if(F.col(name).isNull()).alias(name) for name in xml_columns],
        )
    )
    seasons = find_levels(null_counts, ["season"])["season"]
    exploded_seasons = F.explode(array_literal(seasons, "string")).alias("season")
    season_spine = (
        null_counts.select("country").distinct().select("country", exploded_seasons)
    )
    dense_counts = season_spine.join(null_counts, ["country", "season"], "left").fillna(
        0
    )

    partition_columns = ["column_name", "country"]
    long_df = melt(
        dense_counts,
        xml_columns,
        ["country", "season", "match_count"],
        "bigint",
        "column_name",
    )
    report_df = long_df.select(
        *partition_columns,
        "season",
        "match_count",
        F.col("value").alias("missing_count"),
        F.sum("match_count")
        .over(Window.partitionBy(*partition_columns))
        .alias("country_match_count"),
        F.sum("value")
        .over(Window.partitionBy(*partition_columns))
        .alias("country_missing_count"),
    )
    group_columns = [*partition_columns, "country_match_count", "country_missing_count"]
    wide_df = (
        report_df.groupBy(*group_columns).pivot("season", seasons).sum("missing_count")
    )
    season_columns = make_unique_names(f"missing_{season}" for season in seasons)
    OutputFolder(spark, output_dir).report(
        "missing_events", wide_df.toDF(*group_columns, *season_columns)
    )
    return report_df
