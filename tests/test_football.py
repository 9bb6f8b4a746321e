"""Test the football jobs against row-by-row pandas and NumPy references on dirty data."""

import math
import re
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewright.plans.definitions import load_sql_definition
from tablewright.plans.football import (
    events,
    features,
    forecasts,
    history,
    inference,
    leagues,
)
from tablewright.plans.football.events import (
    COUNTED_EVENTS,
    EVENT_MEASURES,
    MATCH_KEY,
    SIDES,
)
from tablewright.sources.tables import read_raw
from tests.support import (
    roc_auc,
    assert_same_rows,
    load,
    read_counts,
    read_report,
    run_sql,
    standardised,
    student_p_value,
    add_intercept,
    write_rows,
)

LINEUP = list(features.LINEUP_MEASURES)


def parsed(text):
    try:
        return minidom.parseString(text or "")
    except ExpatError:
        return None


def texts(node, tag):
    return [
        "".join(
            child.data
            for child in element.childNodes
            if child.nodeType == child.TEXT_NODE
        )
        for element in node.getElementsByTagName(tag)
    ]


def fit_softmax(design, outcomes, penalty):
    """Fit a multinomial logit by Newton's method; without a penalty, class 0 is the reference.

    Return the coefficients per class, the information matrix and the log-likelihood.
    """
    one_hot = pd.get_dummies(outcomes).to_numpy(float)
    weights = np.zeros((one_hot.shape[1], design.shape[1]))
    ridge = np.tile([0, *[penalty] * (design.shape[1] - 1)], len(weights))
    free_params = slice(1 if penalty else design.shape[1], None)
    for _ in range(25):
        probs = softmax(design, weights)
        covs = [np.diag(row) - np.outer(row, row) for row in probs]
        hessian = np.einsum("nab,ni,nj->aibj", covs, design, design).reshape(
            weights.size, -1
        )
        information = (hessian + np.diag(ridge))[free_params, free_params]
        gradient = ((probs - one_hot).T @ design).ravel() + ridge * weights.ravel()
        weights.ravel()[free_params] -= np.linalg.solve(
            information, gradient[free_params]
        )
    return weights, information, (one_hot * np.log(softmax(design, weights))).sum()


def softmax(design, weights):
    exp_logits = np.exp(design @ weights.T)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def ordinary_fit(predictors, target):
    design = add_intercept(predictors)
    n_obs = len(predictors)
    n_features = predictors.shape[1]
    weights, (rss,), _, _ = np.linalg.lstsq(design, target)
    dof = n_obs - n_features - 1
    r2 = 1 - rss / (target.var(ddof=0) * n_obs)
    std_errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / dof)
    p_values = np.array([student_p_value(t, dof) for t in weights / std_errors])
    aic = n_obs * (math.log(2 * math.pi * rss / n_obs) + 1) + 2 * (n_features + 1)
    stats = (
        n_obs,
        r2,
        1 - (1 - r2) * (n_obs - 1) / dof,
        r2 / (1 - r2) * dof / n_features,
        aic,
    )
    return weights, std_errors, p_values, stats


@pytest.fixture(scope="module")
def matches(rough_data):
    df = load(rough_data, "football_matches").set_index(MATCH_KEY)
    goal_diff = df["home_team_goal"] - df["away_team_goal"]
    result = np.sign(goal_diff).map({1: "Win", 0: "Draw", -1: "Loss"})
    return df.assign(home_goal_diff=goal_diff, home_winner=result)


@pytest.fixture(scope="module")
def event_counts(matches):
    def count_events(match):
        row = {}
        for event in EVENT_MEASURES:
            document = parsed(match[f"{event}_xml"])
            for side in SIDES:
                row[f"{event}_{side}"] = np.nan
                if document and event in COUNTED_EVENTS:
                    team_id = str(match[f"{side}_team_api_id"])
                    row[f"{event}_{side}"] = texts(document, "team").count(team_id)
                elif document:
                    values = [
                        s for s in texts(document, f"{side}pos") if s.strip().isdigit()
                    ]
                    row[f"{event}_{side}"] = pd.Series(
                        map(int, values), dtype=float
                    ).mean()
        return pd.Series(row)

    return matches.apply(count_events, axis=1)


@pytest.fixture(scope="module")
def team_seasons(matches, event_counts):
    by_side = {}
    for side, sign in zip(SIDES, (1, -1)):
        goal_diff = sign * matches["home_goal_diff"]
        stats = {"win": goal_diff > 0, "draw": goal_diff == 0, "loss": goal_diff < 0}
        stats |= {"goals": matches[f"{side}_team_goal"], "goal_diff": goal_diff}
        stats |= {event: event_counts[f"{event}_{side}"] for event in EVENT_MEASURES}
        team_ids = matches[f"{side}_team_api_id"].rename("team_api_id")
        by_side[side] = pd.DataFrame(stats).groupby([team_ids, matches["season"]])
    home, away = (by_side[side].mean() for side in SIDES)
    counts = pd.DataFrame(
        {f"{side}_matches": by_side[side].size() for side in SIDES}
    ).fillna(0)
    means = {"home_": home, "away_": away, "total_": (home + away) / 2}
    return counts.join([df.add_prefix(prefix) for prefix, df in means.items()]).assign(
        home_advantage=home["goals"] / away["goals"].replace(0, np.nan),
        away_disadvantage=away["goals"] / home["goals"].replace(0, np.nan),
    )


@pytest.fixture(scope="module")
def form(matches, team_seasons):
    country_seasons = matches.groupby("country")["season"].agg(
        lambda seasons: sorted(set(seasons))
    )

    def compute_match_form(match):
        prior_seasons = [
            s for s in country_seasons[match["country"]] if s < match["season"]
        ]
        row, advantages = {}, {}
        for side in SIDES:
            keys = [
                (match[f"{side}_team_api_id"], season) for season in prior_seasons[-2:]
            ]
            means = team_seasons.loc[
                [key for key in keys if key in team_seasons.index]
            ].mean()
            row |= {
                f"{side}_team_{col}_season": means[f"total_{col}"]
                for col in history.MEASURES
            }
            advantages[f"{side}_home_advantage_goals_season"] = means["home_advantage"]
        return pd.Series(row | advantages)

    return matches.apply(compute_match_form, axis=1)


@pytest.fixture(scope="module")
def modelling_table(rough_data, matches, form):
    head_to_head, lineups = (
        run_sql(load_sql_definition(name), rough_data).to_pandas().set_index(MATCH_KEY)
        for name in ("head_to_head", "lineup_stats")
    )
    match_cols = "country season home_team_goal away_team_goal home_goal_diff home_winner".split()
    return matches[match_cols].join(
        [form, head_to_head.filter(like="pairing"), lineups]
    )


def test_event_counts_and_malformed_documents(
    spark, rough_data, matches, event_counts, tmp_path
):
    actual = events.match_event_counts(spark, rough_data, tmp_path)
    assert_same_rows(actual, event_counts.reset_index())
    xml_cols = [f"{event}_xml" for event in EVENT_MEASURES]
    malformed_counts = {
        col: matches[col].dropna().map(parsed).isna().sum() for col in xml_cols
    }
    assert read_counts(tmp_path, "malformed_documents") == malformed_counts


def test_team_seasons(spark, rough_data, team_seasons):
    assert_same_rows(
        history.team_season_stats(spark, rough_data), team_seasons.reset_index()
    )


def test_team_form(spark, rough_data, form):
    assert_same_rows(history.team_form(spark, rough_data), form.reset_index())


def test_modelling_table_keeps_every_match(
    spark, rough_data, modelling_table, tmp_path
):
    actual = features.match_features(spark, rough_data, tmp_path)
    assert_same_rows(actual, modelling_table.reset_index())
    output_names = {path.name for path in tmp_path.iterdir()}
    assert output_names == {"team_season_stats", "match_features", "_written"}


def test_history_features_do_not_leak_current_or_future_seasons(spark, small_data):
    def build_history_features(matches):
        form = history.compute_recent_form(
            matches, history.summarise_seasons(matches, ["win"]), ["win"]
        )
        keys_df = matches.where("season <= '2019/2020'").select(MATCH_KEY)
        return keys_df.join(form, MATCH_KEY).join(
            history.compute_head_to_head(matches), MATCH_KEY
        )

    matches = read_raw(spark, small_data, "football_matches")
    modified_goals = F.expr("IF(season >= '2019/2020', 9, home_team_goal)")
    modified_df = matches.withColumn("home_team_goal", modified_goals)
    assert_same_rows(
        build_history_features(modified_df), build_history_features(matches).toArrow()
    )


def test_top_scorers(spark, rough_data, matches):
    counts = Counter()
    for league, document in zip(matches["league"], matches["goal_xml"].map(parsed)):
        for goal in (
            document.documentElement.getElementsByTagName("value") if document else []
        ):
            ids = [(texts(goal, tag) or [""])[0] for tag in ("team", "player1")]
            if all(re.fullmatch(r"\d+", raw_id) for raw_id in ids) and "o" not in texts(
                goal, "goal_type"
            ):
                counts[league, *map(int, ids)] += 1
    goals = pd.Series(counts, name="goals").rename_axis(
        ["league", "team_api_id", "player_api_id"]
    )
    scorers = goals.to_frame().assign(
        league_top=goals == goals.groupby("league").transform("max")
    )
    expected = scorers[
        goals == goals.groupby(["league", "team_api_id"]).transform("max")
    ]
    assert_same_rows(events.top_scorers(spark, rough_data), expected.reset_index())


def test_missing_events_include_seasons_without_matches(
    spark, rough_data, matches, tmp_path
):
    expected = [
        (col, country, season, (group["season"] == season).sum())
        + (
            group[col][group["season"] == season].isna().sum(),
            len(group),
            group[col].isna().sum(),
        )
        for col in matches.filter(like="_xml")
        for country, group in matches.groupby("country")
        for season in set(matches["season"])
    ]
    actual = events.missing_events_by_season(spark, rough_data, tmp_path)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert (
        read_report(tmp_path, "missing_events").shape[1]
        == 4 + matches["season"].nunique()
    )


def test_home_advantage(spark, rough_data, matches):
    expected = []
    for country, goal_diff in matches.groupby("country")["home_goal_diff"]:
        result_rates = [
            (goal_diff > 0).mean(),
            (goal_diff == 0).mean(),
            (goal_diff < 0).mean(),
        ]
        t_value = goal_diff.mean() / goal_diff.sem()
        p_value = student_p_value(t_value, len(goal_diff) - 1)
        t_test = (goal_diff.mean(), goal_diff.sem(), t_value, p_value, p_value < 0.05)
        expected.append((country, len(goal_diff), *result_rates, *t_test))
    actual = leagues.home_advantage_test(spark, rough_data)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-7
    )


@pytest.mark.usefixtures("many_partitions")
def test_bookmaker_auc(spark, rough_data, matches):
    odds = matches[list(leagues.ODDS_COLUMNS.values())].set_axis(
        list(leagues.ODDS_COLUMNS), axis=1
    )
    implied_probs = 1 / odds[(odds > 0).all(axis=1)]
    probs = implied_probs.div(implied_probs.sum(axis=1), axis=0).round(9)
    labels = matches["home_winner"][probs.index]
    counts = labels.value_counts()

    def compute_auc(positive_class, other_classes):
        mask = labels.isin([positive_class, *other_classes])
        return roc_auc(labels[mask] == positive_class, probs[positive_class][mask])

    pairs = [(a, b) for a in counts.index for b in counts.index if a != b]
    schemes = {
        "ovr": ([compute_auc(label, counts.index) for label in counts.index], counts),
        "ovo": (
            [compute_auc(a, [b]) for a, b in pairs],
            [counts[a] + counts[b] for a, b in pairs],
        ),
    }
    expected = [
        (scheme, average, len(labels), np.average(aucs, weights=weights))
        for scheme, (aucs, support) in schemes.items()
        for average, weights in (("macro", None), ("weighted", support))
    ]
    actual = leagues.multiclass_auc(spark, rough_data)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_goals_ols_summary(spark, rough_data, modelling_table):
    df = modelling_table.dropna(subset=LINEUP)
    scaled = standardised(df[LINEUP])
    weights, std_errors, p_values, stats = ordinary_fit(scaled, df["home_team_goal"])
    summary = (*stats, np.linalg.cond(add_intercept(scaled)), (p_values < 0.05).sum())
    expected = [
        term + summary
        for term in zip(["const", *LINEUP], weights, std_errors, p_values)
    ]
    actual = inference.goals_ols_summary(spark, rough_data)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-7
    )


def test_goals_rfe_path(spark, rough_data, modelling_table):
    df = modelling_table.dropna(subset=LINEUP)
    cols = sorted(LINEUP)
    expected = []
    while cols:
        weights, _, p_values, stats = ordinary_fit(df[cols], df["home_team_goal"])
        step = (len(cols), ",".join(cols))
        dropped_col = cols.pop(np.abs(weights[1:]).argmin())
        expected.append(
            (*step, dropped_col if cols else None, *stats, (p_values[1:] < 0.05).sum())
        )
    actual = inference.goals_rfe_path(spark, rough_data)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-7
    )


def test_result_logit_summary(spark, rough_data, modelling_table):
    rating_cols = list(inference.OVERALL_RATINGS)
    df = modelling_table.dropna(subset=rating_cols)
    design = add_intercept(standardised(df[rating_cols]))
    weights, information, loglik = fit_softmax(design, df["home_winner"], penalty=0)
    null_loglik = fit_softmax(design[:, :1], df["home_winner"], penalty=0)[2]
    log_ratio = loglik - null_loglik
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    stats = (
        len(df),
        loglik,
        null_loglik,
        2 * log_ratio,
        math.exp(-log_ratio) * (1 + log_ratio),
    )
    stats += (1 - loglik / null_loglik, 12 - 2 * loglik)
    terms = [
        (outcome, term)
        for outcome in ("Loss", "Win")
        for term in ("const", *rating_cols)
    ]
    expected = [
        (
            *term,
            weight,
            std_error,
            math.erfc(abs(weight / std_error) / math.sqrt(2)),
            *stats,
        )
        for term, weight, std_error in zip(terms, weights[1:].ravel(), std_errors)
    ]
    actual = inference.result_logit_summary(spark, rough_data)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-7
    )


def test_result_rfe_path(spark, rough_data, modelling_table):
    df = modelling_table.dropna(subset=LINEUP)
    cols = sorted(LINEUP)
    expected = []
    null_loglik = fit_softmax(np.ones((len(df), 1)), df["home_winner"], penalty=0)[2]
    while cols:
        design = add_intercept(df[cols] - df[cols].mean())
        weights = fit_softmax(design, df["home_winner"], penalty=1)[0]
        loglik = fit_softmax(design, df["home_winner"], penalty=0)[2]
        n_features = len(cols)
        feature_names = ",".join(cols)
        dropped_col = cols.pop((weights[:, 1:] ** 2).sum(axis=0).argmin())
        stats = (loglik, 1 - loglik / null_loglik, 4 * (n_features + 1) - 2 * loglik)
        expected.append(
            (n_features, feature_names, dropped_col if cols else None, *stats)
        )
    actual = inference.result_rfe_path(spark, rough_data)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=1e-7
    )


def test_rfecv_uses_complete_cases_per_feature_block(
    spark, rough_data, modelling_table
):
    actual = inference.block_rfecv(spark, rough_data, repeats=10).toPandas()
    assert actual["block"].value_counts().to_dict() == {
        "form": 26,
        "lineup": 8,
        "pairing": 2,
    }
    for _, block in actual.set_index("feature").groupby("block"):
        cols = list(block.index)
        ranks = dict.fromkeys(block.index, 1)
        df = modelling_table.dropna(subset=cols)
        n_selected = block["selected"].sum()
        while len(cols) > n_selected:
            solution = np.linalg.lstsq(
                df[cols] - df[cols].mean(), df["home_team_goal"], 1e-10
            )
            rank = len(cols) - n_selected + 1
            ranks[cols.pop(np.abs(solution[0]).argmin())] = rank
        assert set(block["sample_size"]) == {len(df)}
        assert block["elimination_rank"].to_dict() == ranks


@pytest.fixture(scope="module")
def past_and_latest(modelling_table):
    df = modelling_table.dropna(subset=list(forecasts.FORECAST_FEATURES))
    is_latest = df["season"] == modelling_table["season"].max()
    return df[~is_latest], df[is_latest]


def test_goal_forecasts(spark, rough_data, past_and_latest, tmp_path):
    (train, test), cols = past_and_latest, list(forecasts.FORECAST_FEATURES)
    goal_cols = ["home_team_goal", "away_team_goal"]
    weights = np.linalg.lstsq(add_intercept(train[cols]), train[goal_cols])[0]
    home, away = (add_intercept(test[cols]) @ weights).T
    expected = test[goal_cols].assign(
        predicted_home_goals=home, predicted_away_goals=away
    )
    assert_same_rows(
        forecasts.match_goals_model(spark, rough_data, tmp_path), expected.reset_index()
    )
    scores = read_report(tmp_path, "goal_forecast_scores").set_index("side")
    assert scores.loc["home", "mae"] == pytest.approx(
        (test["home_team_goal"] - home).abs().mean()
    )


def test_result_forecasts(spark, rough_data, past_and_latest, tmp_path):
    (train, test), cols = past_and_latest, list(forecasts.FORECAST_FEATURES)
    weights = fit_softmax(
        add_intercept(standardised(train[cols])), train["home_winner"], 1
    )[0]
    scaled = (test[cols] - train[cols].mean()) / train[cols].std(ddof=0)
    probs = pd.DataFrame(
        softmax(add_intercept(scaled), weights), test.index, inference.RESULTS
    )
    expected = test[["home_winner"]].assign(
        **{f"p_{result.lower()}": probs[result] for result in ("Win", "Draw", "Loss")},
        predicted=probs.idxmax(axis=1),
    )
    actual = forecasts.match_result_model(spark, rough_data, tmp_path)
    assert_same_rows(actual, expected.reset_index())
    accuracy = (expected["predicted"] == expected["home_winner"]).mean()
    baseline = (expected["home_winner"] == train["home_winner"].mode()[0]).mean()
    scores = read_report(tmp_path, "result_forecast_scores").iloc[0]
    assert list(scores) == pytest.approx([accuracy, baseline])


def test_lineup_stats_can_use_previous_season_ratings(spark, tiny_data, tmp_path):
    rating_by_season = {"2015/2016": 60.0, "2016/2017": 70.0}
    matches = [
        {"match_api_id": match_id, "country": "A", "season": season, "home_player_1": 9}
        for match_id, season in enumerate(rating_by_season)
    ]
    ratings = [
        {"player_api_id": 9, "season": season, "overall_rating": rating}
        for season, rating in rating_by_season.items()
    ]
    write_rows(tmp_path, tiny_data, "football_matches", matches)
    write_rows(tmp_path, tiny_data, "player_seasons", ratings)
    actual = features.lineup_stats(spark, tmp_path, previous_season=True)
    assert dict(actual.select("match_api_id", "home_overall_rating").collect()) == {
        0: None,
        1: 60,
    }
