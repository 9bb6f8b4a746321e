"""Test feature binning and tree evaluation for gradient boosting."""

import numpy as np
import pandas as pd
import pytest

from tablewright.ml import boosting
from tablewright.ml.boosting import BoostingRound, bin_edges
from tablewright.ml.learners import Boosted, LeastSquares
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.trees import SplitCondition, Leaf
from tablewright.runtime import materialize, create_small_dataframe

ROLES = FeatureRoles(("constant", "x", "y", "weak", "noise"))
FLAG = Task(("id",), "flag", ROLES, (0, 1))
AMOUNT = Task(("id",), "amount", ROLES)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(1_600, 4)), columns=ROLES.numeric[1:])
    amount = 2 * pdf.x - pdf.y.abs() * 2 + pdf.weak / 2 + rng.normal(size=len(pdf)) * 2
    labels = {"amount": amount, "flag": (amount > 0).astype(int)}
    return spark.createDataFrame(pdf.assign(id=pdf.index, constant=1.0, **labels))


def test_bin_edges_separate_distinct_values_despite_skew():
    assert list(bin_edges(np.array([3.0, 1, 1, 2]))) == [1.5, 2.5]
    edges = bin_edges(np.append(np.zeros(500), np.arange(1.0, 501)))
    assert edges[0] == 0.5 and len(edges) == 16 and not len(bin_edges(np.ones(9)))


@pytest.mark.parametrize(
    "outputs", [boosting.compiled_outputs, boosting.interpreted_outputs]
)
def test_unbalanced_trees_return_matching_leaf_values(spark, outputs):
    rng = np.random.default_rng(1)

    def generate_leaves(path=()):
        if len(path) == 5 or rng.random() < 0.3:
            return [Leaf(path, float(rng.normal() * 10.0 ** rng.integers(-9, 9)))]
        feature_index = int(rng.integers(4))
        threshold = int(rng.integers(62)) / 2
        return [
            leaf
            for above in (False, True)
            for leaf in generate_leaves(
                (*path, SplitCondition(feature_index, above, threshold))
            )
        ]

    rounds = [BoostingRound(generate_leaves(), {}) for _ in range(8)] + [
        BoostingRound([Leaf((), 0.5)], {})
    ]
    rows = [(bins, 0) for bins in rng.integers(boosting.BINS, size=(300, 4)).tolist()]
    df = materialize(
        create_small_dataframe(spark, rows, "bins array<tinyint>, root int")
    )
    scored_df, output_columns = outputs(df, rounds)
    for bins, *actual in scored_df.selectExpr("bins", *output_columns).collect():
        assert actual == [
            leaf.value
            for boosting_round in rounds
            for leaf in boosting_round.leaves
            if all(
                (bins[feature_index] > threshold) == above
                for feature_index, above, threshold in leaf.path
            )
        ]
