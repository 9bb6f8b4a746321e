"""A linear classification head on image embeddings from a frozen network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite
from tablewright.ml.learners import Logistic
from tablewright.ml.preparation import FeatureRoles
from tablewright.ml.tasks import Task
from tablewright.ml.training import fit_model, filter_split
from tablewright.operators.categories import collect_levels
from tablewright.operators.metrics import argmax_probability
from tablewright.operators.rollups import share_where
from tablewright.operators.sampling import with_split
from tablewright.plans import job
from tablewright.runtime import materialize
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_raw

EMBEDDING_WIDTH = 64


def filter_valid_embeddings(
    embeddings: DataFrame, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return labelled rows whose embedding has exactly ``width`` values, all finite."""
    all_finite = F.forall("embedding", lambda value: finite(value).isNotNull())
    is_valid = (F.array_size("embedding") == width) & all_finite
    return embeddings.filter(F.col("label").isNotNull() & is_valid)


@job
def image_class_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Fit a class-balanced softmax head on a stratified 64/16/20 split and classify every image.

    Also writes a report of accuracy and cross-entropy per split.
    """
    output = OutputFolder(spark, output_dir)
    embeddings = filter_valid_embeddings(read_raw(spark, data_dir, "embeddings"), width)
    split_df = materialize(
        with_split(embeddings, ["vec_id"], ["label"], test=0.2, validation=0.2)
    )
    labels = collect_levels(split_df.select("label").distinct())
    feature_exprs = {
        f"value_{index}": f"double(embedding[{index}])" for index in range(width)
    }
    classes = tuple(sorted(row.label for row in labels))
    task = Task(("vec_id",), "image_class", FeatureRoles(tuple(feature_exprs)), classes)
    feature_columns = [f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    features_df = split_df.selectExpr(
        "vec_id", "label AS image_class", "split", *feature_columns
    )

    model = fit_model(filter_split(features_df, "train"), task, Logistic(), fill="mean")
    classified = model.transform(features_df).select(
        "vec_id",
        F.col("image_class").alias("label"),
        "split",
        task.class_at(argmax_probability()).cast("int").alias("predicted"),
        F.array_max("probabilities").alias("confidence"),
        F.get("probabilities", task.label().cast("int")).alias("label_probability"),
    )
    predictions = output.table("image_class_predictions", classified)
    scores = predictions.groupBy("split").agg(
        share_where(F.col("label") == F.col("predicted")).alias("accuracy"),
        F.avg(-F.log("label_probability")).alias("cross_entropy"),
    )
    output.report("image_class_scores", scores)
    return predictions
