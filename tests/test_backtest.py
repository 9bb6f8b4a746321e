"""Test that the backtest forecasts each season using only earlier data."""

import numpy as np
from pyspark.sql import functions as F

from tablewright.plans.football.forecasts import match_backtest
from tablewright.sources.tables import read_raw
from tests.support import assert_same_rows, load, read_report

CUTOFF_SEASON = "2020/2021"


def test_future_results_and_ratings_do_not_leak_into_forecasts(
    spark, small_data, tmp_path
):
    forecasts = match_backtest(spark, small_data, tmp_path).toPandas()
    np.testing.assert_allclose(forecasts.filter(regex="^p_").sum(axis=1), 1)
    seasons = forecasts.groupby("season").training_count.agg(["max", "size"])
    assert list(seasons["max"].diff()[1:]) == list(seasons["size"][:-1])
    odds = (
        forecasts[["match_api_id"]]
        .merge(load(small_data, "football_matches"))
        .filter(like="odds_")
    )
    inverse_odds = 1 / odds.where(odds > 0)
    implied_probabilities = inverse_odds.div(
        inverse_odds.sum(axis=1, skipna=False), axis=0
    )
    np.testing.assert_allclose(forecasts.filter(like="book_"), implied_probabilities)
    assert (
        read_report(tmp_path, "backtest_scores").matches.sum()
        == forecasts.book_win.count()
    )

    columns_to_perturb = {
        "football_matches": "home_team_goal",
        "player_seasons": "overall_rating",
    }
    for table, column in columns_to_perturb.items():
        perturbed_value = F.when(F.col("season") >= CUTOFF_SEASON, 9).otherwise(
            F.col(column)
        )
        perturbed_df = read_raw(spark, small_data, table).withColumn(
            column, perturbed_value
        )
        perturbed_df.write.parquet(f"{tmp_path}/{table}.parquet")
    rerun_df = (
        match_backtest(spark, tmp_path)
        .where(F.col("season") <= CUTOFF_SEASON)
        .drop("home_winner")
    )
    assert CUTOFF_SEASON in seasons.index
    assert_same_rows(
        rerun_df,
        forecasts[forecasts.season <= CUTOFF_SEASON].drop(columns="home_winner"),
        1e-7,
    )
