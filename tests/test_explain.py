"""Test model explanations against their mathematical definitions."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tablewright.ml import explain
from tablewright.ml.learners import Boosted, Forest
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_model
from tablewright.ml.trees import SplitCondition, Leaf
from tests.support import load


@pytest.mark.parametrize(
    ("learner", "score"),
    [
        (
            Boosted(trees=5, max_depth=4, min_leaf=3),
            "ln(probabilities[1] / probabilities[0])",
        ),
        (Forest(trees=5, max_depth=4, min_leaf=3, min_split=30), "probabilities[1]"),
    ],
)
def test_tree_contributions_match_exact_shapley_values(spark, learner, score):
    features = ["a", "b", "c"]
    pdf = pd.DataFrame(np.random.default_rng(2).normal(size=(150, 3)), columns=features)
    labelled = pdf.assign(
        id=pdf.index, flag=(pdf["a"] * pdf["b"] + pdf["c"] / 2 > 0).astype(int)
    )
    df = spark.createDataFrame(labelled)
    task = Task(("id",), "flag", FeatureRoles(features), (0, 1))
    model = fit_model(df, task, learner, scaled=False)
    actual = explain.tree_contributions(
        df.where("id = 3"), df, ["id"], model
    ).toPandas()

    orders = list(permutations(features))
    coalitions = {
        "".join(sorted(order[:size])) for order in orders for size in range(4)
    }
    coalition_samples = pd.concat(
        pdf.assign(**pdf.loc[3, list(coalition)], coalition=coalition)
        for coalition in coalitions
    )
    scored_df = model.transform(spark.createDataFrame(coalition_samples))
    scores = scored_df.selectExpr("coalition", f"{score} AS score")
    coalition_values = {
        frozenset(coalition): mean
        for coalition, mean in scores.groupBy("coalition").avg().collect()
    }

    def compute_marginal_contribution(feature, order):
        predecessors = frozenset(order[: order.index(feature)])
        return (
            coalition_values[predecessors | {feature}] - coalition_values[predecessors]
        )

    expected = [
        np.mean([compute_marginal_contribution(feature, order) for order in orders])
        for feature in actual["feature"]
    ]
    np.testing.assert_allclose(actual["contribution"], expected, atol=1e-9)
    np.testing.assert_allclose(
        actual["base_value"], coalition_values[frozenset()], atol=1e-9
    )


def test_leaves_covering_the_same_region_are_merged():
    lower = SplitCondition(0, True, 2.0)
    upper = SplitCondition(0, False, 5.0)
    other = SplitCondition(1, False, 0.5)
    redundant_bounds = (SplitCondition(0, True, 1.0), SplitCondition(0, False, 9.0))
    leaves = [
        Leaf((lower, upper, other), 1.0),
        Leaf((other, upper, lower, *redundant_bounds), 2.0),
        Leaf((), 4.0),
    ]
    assert explain.merge_leaves(leaves) == [
        Leaf((upper, lower, other), 3.0),
        Leaf((), 4.0),
    ]


def test_leaves_with_the_same_features_share_one_lookup_grid(spark, monkeypatch):
    pdf = pd.DataFrame(
        np.random.default_rng(2).normal(size=(400, 3)), columns=["a", "b", "c"]
    )
    df = spark.createDataFrame(
        pdf.assign(id=pdf.index, amount=pdf.a * pdf.b + pdf.c / 2)
    )
    task = Task(("id",), "amount", FeatureRoles(("a", "b", "c")))
    model = fit_model(df, task, Boosted(trees=6, max_depth=4, min_leaf=3, holdout=0))
    original_in_grids = explain._in_grids
    captured = []
    monkeypatch.setattr(
        explain,
        "_in_grids",
        lambda tree_leaves: captured.append(original_in_grids(tree_leaves))
        or captured[-1],
    )

    def collect_contributions():
        contributions_df = explain.tree_contributions(df, df, ["id"], model).sort(
            "id", "feature"
        )
        return contributions_df.select("contribution", "base_value").collect()

    grid_contributions = collect_contributions()
    monkeypatch.setattr(explain, "_MOST_GRID_CELLS", 0)
    np.testing.assert_allclose(grid_contributions, collect_contributions(), atol=1e-12)
    (grids, ungrouped_leaves), (baseline_grids, baseline_leaves) = captured
    assert (
        not baseline_grids
        and len(grids) + len(ungrouped_leaves) < len(baseline_leaves) / 2
    )
