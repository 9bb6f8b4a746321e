"""Train a model and release it: save, reload, validate, evaluate and publish."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.evaluation import evaluate, greater_is_better
from tablewright.ml.imputation import KnnImputer
from tablewright.ml.learners import Boosted, Learner, build_constant_model
from tablewright.ml.preparation import fit_encoder
from tablewright.ml.tasks import Task, TrainingSet
from tablewright.operators.metrics import argmax_probability
from tablewright.operators.reshaping import union_tagged
from tablewright.runtime import run_in_parallel, parallel_map
from tablewright.sources import files
from tablewright.sources.outputs import OutputFolder

HEADLINE_METRICS = (
    "accuracy",
    "balanced_accuracy",
    "precision",
    "recall",
    "f1",
    "roc_auc",
)
_RELOAD_TOLERANCE = 1e-9
_PUBLISHED = "_PUBLISHED"


def filter_split(split_df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return split_df.filter(F.col("split") == split)


def fit_model(
    df: DataFrame,
    task: Task,
    learner: Learner,
    fill: str = "median",
    scaled: bool = True,
) -> PipelineModel:
    """Fit the preprocessing stages and the model using only ``df``.

    ``fill`` sets the numeric imputation strategy: ``median``, ``mean`` or ``neighbours`` (KNN, k=3).
    """
    roles, stages = task.features, []
    if fill == "neighbours":
        imputer = KnnImputer.learn(df.withColumn("draw", task.draw()), roles.numeric)
        df = imputer.transform(df)
        roles, stages, fill = (
            replace(roles, numeric=tuple(imputer.filled_names)),
            [imputer],
            "mean",
        )
    df = task.arrange(df, learner.values_per_task)
    encoder, (label_counts,) = run_in_parallel(
        lambda: fit_encoder(df, roles, fill, scaled),
        lambda: task.count_labels(df, [F.lit(True)]),
    )
    training_set = TrainingSet.encode(df, encoder, label_counts)
    return PipelineModel([*stages, encoder, *learner.fit(training_set)])


def fit_best(
    df: DataFrame,
    task: Task,
    learners: Sequence[Learner],
    metric: str,
    holdout: float = 0.1,
) -> tuple[PipelineModel, dict[Learner, float]]:
    """Fit learners in parallel and return the best model on a holdout set, plus all scores.

    The holdout set is also the early-stopping set, so boosted learners with the same ``holdout``
    fraction need no extra validation rows and share their passes over the data.
    """
    df = task.arrange(df, Learner.values_per_task)
    is_holdout = F.col("draw") < holdout
    encoder, (all_counts, train_counts) = run_in_parallel(
        lambda: fit_encoder(df, task.features),
        lambda: task.count_labels(df, [F.lit(True), ~is_holdout]),
    )

    boosted = [x for x in learners if isinstance(x, Boosted) and x.holdout == holdout]
    others = [x for x in learners if x not in boosted]

    def fit_boosted() -> list[list[Transformer]]:
        training_set = TrainingSet.encode(df, encoder, all_counts)
        if not (boosted and all_counts.can_be_learned):
            return [learner.fit(training_set) for learner in boosted]
        return [
            stages for _, stages in boosted[0].fit_side_by_side(boosted, training_set)
        ]

    def fit_learner(learner: Learner) -> list[Transformer]:
        return learner.fit(
            TrainingSet.encode(df.filter(~is_holdout), encoder, train_counts)
        )

    boosted_fits, other_fits = run_in_parallel(
        fit_boosted, lambda: parallel_map(fit_learner, others)
    )
    stages_by_learner = dict(zip(boosted + others, boosted_fits + other_fits))
    models = [
        PipelineModel([encoder, *stages_by_learner[learner]]) for learner in learners
    ]
    predictions = {
        str(index): model.transform(df.filter(is_holdout)).select("label", task.answer)
        for index, model in enumerate(models)
    }
    results = (
        evaluate(union_tagged(predictions, "place"), ["place"], task, [metric])
        .dropna()
        .collect()
    )
    scores = {int(row.place): row.score for row in results}
    select_best = max if greater_is_better(metric) else min
    best_index = select_best(sorted(scores), key=scores.get, default=0)
    return models[best_index], {
        learners[index]: score for index, score in sorted(scores.items())
    }


def _list_versions(output: OutputFolder, name: str) -> list[str]:
    """List a model's version directories, including unpublished ones, oldest first."""
    model_dir = output.path(f"models/{name}")
    children = files.list_child_names(output.spark, model_dir)
    return [
        f"{model_dir}/{child}" for child in children if re.fullmatch(r"v\d{6}", child)
    ]


def _save_unpublished_version(
    model: PipelineModel, output: OutputFolder, name: str
) -> str:
    latest_version = max(
        (int(path[-6:]) for path in _list_versions(output, name)), default=0
    )
    version_path = f"{output.claim(f'models/{name}')}/v{latest_version + 1:06}"
    model.save(version_path)
    return version_path


def save_model(model: PipelineModel, output: OutputFolder, name: str) -> None:
    """Save the preprocessing stages and model as a new version under ``models``.

    A marker file publishes it once complete, so a failed save leaves the previous version active.
    """
    files.touch(
        output.spark, f"{_save_unpublished_version(model, output, name)}/{_PUBLISHED}"
    )


def load_model(output: OutputFolder, name: str) -> PipelineModel:
    """Load the latest published version of a model from the output folder."""
    for version_path in reversed(_list_versions(output, name)):
        if files.exists(output.spark, f"{version_path}/{_PUBLISHED}"):
            return PipelineModel.load(version_path)
    raise FileNotFoundError(f"{output.root} holds no published model named {name}")


def _validate_reloaded_predictions(
    model: PipelineModel, stored_df: DataFrame, task: Task
) -> None:
    scored_df = model.transform(
        stored_df.select(*task.columns, F.col(task.answer).alias("stored"))
    )
    expected = F.col(task.answer)
    actual = F.col("stored")
    if task.classes is None:
        abs_diff = F.abs(expected - actual)
    else:
        abs_diff = F.array_max(F.zip_with(expected, actual, lambda a, b: F.abs(a - b)))
    if num_mismatches := scored_df.filter(
        abs_diff.isNull() | (abs_diff > _RELOAD_TOLERANCE)
    ).count():
        raise ValueError(
            f"The reloaded model answers {num_mismatches} test rows differently"
        )


def compare_with_baseline(predictions_df: DataFrame, task: Task) -> DataFrame:
    """Return each metric's test score for the ``model`` and for a constant ``baseline``."""
    labelled_df = predictions_df.withColumn("label", task.label())
    (label_counts,) = task.count_labels(labelled_df, [F.col("split") == "train"])
    test_df = filter_split(labelled_df, "test")
    baseline_df = build_constant_model(label_counts).transform(test_df)
    if task.classes is not None:
        baseline_df = baseline_df.withColumn("predicted", argmax_probability())
    metrics = HEADLINE_METRICS if len(task.classes or ()) == 2 else None
    combined_df = union_tagged({"model": test_df, "baseline": baseline_df}, "model")
    scores_df = evaluate(combined_df, ["model"], task, metrics)
    return (
        scores_df.groupBy("metric").pivot("model", ["model", "baseline"]).max("score")
    )


def release_model(
    model: PipelineModel,
    split_df: DataFrame,
    task: Task,
    output: OutputFolder,
    name: str,
    also: Sequence[str] = (),
) -> DataFrame:
    """Save and reload a fitted model, then write and return its predictions for all rows.

    Fails without publishing the model if the original and reloaded models disagree on a test row.
    Test scores are reported alongside those of a constant baseline. For classification,
    ``predicted`` holds the class index. ``also`` lists additional model output columns to keep.
    """
    version_path = _save_unpublished_version(model, output, name)
    scored_df = PipelineModel.load(version_path).transform(split_df)
    if "predicted" not in scored_df.columns:
        scored_df = scored_df.withColumn("predicted", argmax_probability())
    output_cols = dict.fromkeys([*split_df.columns, task.answer, "predicted", *also])
    predictions_df = output.table(f"{name}_predictions", scored_df.select(*output_cols))
    run_in_parallel(
        lambda: output.report(
            f"{name}_test_scores", compare_with_baseline(predictions_df, task)
        ),
        lambda: _validate_reloaded_predictions(
            model, filter_split(predictions_df, "test"), task
        ),
    )
    files.touch(output.spark, f"{version_path}/{_PUBLISHED}")
    return predictions_df
