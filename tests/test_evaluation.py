"""Test that only the requested metrics are computed."""

from tablewright.ml.evaluation import evaluate
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task


def test_mae_computes_each_prediction_once(spark):
    prediction_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            prediction_count.add(len(batch))
            yield batch

    df = spark.range(100).selectExpr(
        "0 AS fold", "double(id) AS label", "id + 2D AS predicted"
    )
    task = Task(("id",), "amount", FeatureRoles())
    scores = evaluate(df.mapInArrow(count_rows, df.schema), ["fold"], task, ["mae"])
    assert scores.collect() == [(0, "mae", 2.0)] and prediction_count.value == 100
