"""Exact model metrics, for any number of models and folds at once.

Every operator takes a DataFrame of predictions and the grouping columns ``by`` that identify each
model. The ground truth is in ``label``. The model output is a class or number in ``predicted``, a
``score`` that is high for the positive class, or an array of class ``probabilities``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import ratio_or_zero
from tablewright.operators.ordering import with_running_totals
from tablewright.operators.quantiles import exact_quantiles

CLASS_MEASURES = ("precision", "recall", "f1")
AVERAGES = ("micro", "macro", "weighted")
RANKING_METRICS = ("average_precision", "roc_auc")
PAIRWISE_AUC_METRICS = (
    "roc_auc_ovr",
    "roc_auc_ovr_weighted",
    "roc_auc_ovo",
    "roc_auc_ovo_weighted",
)
REGRESSION_METRICS = ("r2", "explained_variance", "mae", "median_ae", "mse", "rmse")


def argmax_probability(probabilities: str = "probabilities") -> Column:
    """Return the zero-based index of the highest probability, taking the first on ties."""
    return (F.array_position(probabilities, F.array_max(probabilities)) - 1).cast("int")


def confusion_counts(
    predictions: DataFrame, by: Sequence[str], cells_df: DataFrame | None = None
) -> DataFrame:
    """Count rows per true and predicted class, including cells in ``cells_df`` even if empty."""
    group_cols = [*by, "label", "predicted"]
    counts_df = predictions.select(*group_cols, F.lit(1).alias("row_count"))
    if cells_df is not None:
        counts_df = counts_df.unionByName(cells_df.withColumn("row_count", F.lit(0)))
    return counts_df.groupBy(*group_cols).agg(F.sum("row_count").alias("row_count"))


def with_confusion_shares(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each cell's share of all rows, of its true class and of its predicted class."""
    partition_cols = {"all": [], "true": ["label"], "predicted": ["predicted"]}
    return counts_df.withColumns(
        {
            f"share_of_{name}": ratio_or_zero(
                "row_count", F.sum("row_count").over(Window.partitionBy(*by, *columns))
            )
            for name, columns in partition_cols.items()
        }
    )


def class_scores(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class ``support``, ``precision``, ``recall`` and ``f1`` from confusion counts."""
    unpivot_expr = """inline(array(
        struct(label, row_count AS support, 0L AS flagged,
               IF(label = predicted, row_count, 0L) AS hits),
        struct(predicted AS label, 0L AS support, row_count AS flagged, 0L AS hits)
    ))"""
    support = F.sum("support")
    predicted_positives = F.sum("flagged")
    tp = F.sum("hits")
    return (
        counts_df.select(*by, F.expr(unpivot_expr))
        .groupBy(*by, "label")
        .agg(
            support.alias("support"),
            tp.alias("hits"),
            ratio_or_zero(tp, predicted_positives).alias("precision"),
            ratio_or_zero(tp, support).alias("recall"),
            ratio_or_zero(2 * tp, support + predicted_positives).alias("f1"),
        )
    )


def overall_scores(
    per_class_df: DataFrame, by: Sequence[str], positive: object = 1
) -> DataFrame:
    """Compute accuracy, balanced accuracy, positive-class metrics and averages across classes.

    Balanced accuracy is the mean recall of the ``classes_present``.
    """
    support = F.col("support")
    accuracy = ratio_or_zero(F.sum("hits"), F.sum(support))
    metrics = {
        "row_count": F.sum(support),
        "classes_present": F.count_if(support > 0),
        "accuracy": accuracy,
        "balanced_accuracy": F.avg(F.when(support > 0, F.col("recall"))),
    }
    for name in CLASS_MEASURES:
        metrics[name] = F.max(
            F.when(F.col("label") == positive, F.col(name)).otherwise(0.0)
        )
        metrics[f"{name}_micro"] = accuracy
        metrics[f"{name}_macro"] = F.avg(name)
        metrics[f"{name}_weighted"] = ratio_or_zero(
            F.sum(support * F.col(name)), F.sum(support)
        )
    return per_class_df.groupBy(*by).agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per class, plus the ``micro``, ``macro`` and ``weighted`` averages."""
    per_class_df = class_scores(counts_df, by).withColumn(
        "label", F.col("label").cast("string")
    )
    averages = [
        F.struct(
            F.lit(average).alias("label"),
            F.col("row_count").alias("support"),
            *[F.col(f"{name}_{average}").alias(name) for name in CLASS_MEASURES],
        )
        for average in AVERAGES
    ]
    overall_df = overall_scores(per_class_df, by, positive=None).select(
        *by, F.inline(F.array(*averages))
    )
    report_df = per_class_df.drop("hits").unionByName(overall_df)
    return report_df.withColumnsRenamed(
        {name: f"{name}_score" for name in CLASS_MEASURES}
    )


def ranking_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall points, using each distinct ``score`` as a >= threshold."""
    counts_df = scored_df.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") != 1).alias("negatives"),
    )
    tp = F.col("positives_running")
    fp = F.col("negatives_running")
    score_desc = [F.isnull("score"), -F.col("score")]
    return with_running_totals(
        counts_df, by, score_desc, ["positives", "negatives"]
    ).select(
        *by,
        "score",
        "positives",
        "negatives",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        F.try_divide(tp, "positives_total").alias("tpr"),
        F.try_divide(fp, "negatives_total").alias("fpr"),
        F.try_divide(tp, tp + fp).alias("precision_score"),
    )


def ranking_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC (ties count half) and step-wise average precision; null if single-class."""
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives").cast("double")
    total_pairs = F.sum(positives) * F.sum(negatives)
    concordant_pairs = F.sum(negatives * (F.col("true_positives") - positives / 2))
    average_precision = F.sum(positives * F.col("precision_score")) / F.sum(positives)
    return (
        ranking_curve(scored_df, by)
        .groupBy(*by)
        .agg(
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            F.when(total_pairs > 0, average_precision).alias("average_precision"),
        )
    )


def multiclass_auc(
    predictions: DataFrame, by: Sequence[str], num_classes: int
) -> DataFrame:
    """Compute macro and weighted one-vs-rest and one-vs-one AUC; null if a class is absent.

    ``label`` is the index of the true class in ``probabilities``.
    """
    class_cols = [f"class_{i}" for i in range(num_classes)]
    counts_df = (
        predictions.select(
            *by, "label", F.posexplode("probabilities").alias("own", "score")
        )
        .groupBy(*by, "own", "score")
        .agg(
            *[
                F.count_if(F.col("label") == i).alias(name)
                for i, name in enumerate(class_cols)
            ]
        )
    )
    positives = F.get(F.array(*class_cols), "own")
    pairwise_stats = [
        F.struct(
            F.sum(positives * (F.col(f"{name}_running") - F.col(name) / 2)).alias(
                "wins"
            ),
            F.sum(name).alias("rival_size"),
            F.lit(i).alias("rival"),
        )
        for i, name in enumerate(class_cols)
    ]
    class_pairs_df = (
        with_running_totals(counts_df, [*by, "own"], ["score"], class_cols)
        .groupBy(*by, "own")
        .agg(
            F.sum(positives).alias("size"),
            F.sum(F.expr(" + ".join(class_cols))).alias("rows"),
            F.array(*pairwise_stats).alias("duels"),
        )
        .select(*by, "own", "size", "rows", F.inline("duels"))
        .filter(F.col("own") != F.col("rival"))
    )
    support = F.col("size")
    other_support = F.col("rival_size")
    row_count = F.col("rows")
    concordant_per_positive = F.try_divide("wins", support)
    ovr_contribution = F.try_divide(concordant_per_positive, row_count - support)
    ovo_auc = F.try_divide(concordant_per_positive, other_support)
    averages = (
        F.sum(ovr_contribution) / num_classes,
        F.sum(ovr_contribution * support / row_count),
        F.avg(ovo_auc),
        F.sum(ovo_auc * (support + other_support)) / F.sum(support + other_support),
    )
    return class_pairs_df.groupBy(*by).agg(
        F.coalesce(F.max(row_count), F.lit(0)).alias("row_count"),
        *[
            F.when(F.min(support) > 0, average).alias(name)
            for name, average in zip(PAIRWISE_AUC_METRICS, averages)
        ],
    )


def threshold_outcomes(
    scored_df: DataFrame, by: Sequence[str], groups_df: DataFrame
) -> DataFrame:
    """Compute confusion counts and metrics with scores above 0%, 1%, ... 100% predicted positive.

    ``groups_df`` lists the values of ``by``; an empty group scores 0 throughout. Rows are counted
    once, at the highest threshold they exceed, which avoids a cross join with the thresholds.
    """
    score = F.col("score")
    rounded_pct = F.rint(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * 100).cast(
        "int"
    )
    threshold_pct = F.when(score > rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    binned_df = scored_df.select(*by, threshold_pct.alias("threshold_pct"), "label")
    grid_df = groups_df.withColumn(
        "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )
    counts_df = (
        binned_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy(*by, "threshold_pct")
        .agg(
            F.count("label").alias("rows"),
            F.count_if(F.col("label") == 1).alias("positives"),
        )
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(F.desc("threshold_pct"))
    predicted_positives = F.sum("rows").over(running_window)
    tp = F.sum("positives").over(running_window)
    positives = F.sum("positives").over(group_window)
    negatives = F.sum("rows").over(group_window) - positives
    tn = negatives - predicted_positives + tp
    balanced_accuracy = (
        ratio_or_zero(tp, positives) + ratio_or_zero(tn, negatives)
    ) / 2
    return counts_df.select(
        *by,
        "threshold_pct",
        tp.alias("tp"),
        (predicted_positives - tp).alias("fp"),
        (positives - tp).alias("fn"),
        tn.alias("tn"),
        ratio_or_zero(predicted_positives, F.sum("rows").over(group_window)).alias(
            "flagged_share"
        ),
        ratio_or_zero(tp, predicted_positives).alias("precision_score"),
        ratio_or_zero(tp, positives).alias("recall_score"),
        ratio_or_zero(2 * tp, predicted_positives + positives).alias("f1_score"),
        balanced_accuracy.alias("balanced_accuracy"),
    ).filter(F.col("threshold_pct") >= 0)


def threshold_scores(
    scored_df: DataFrame, by: Sequence[str], groups_df: DataFrame
) -> DataFrame:
    """Return predicted positive rate, precision, recall and F1 from :func:`threshold_outcomes`."""
    return threshold_outcomes(scored_df, by, groups_df).drop(
        "tp", "fp", "fn", "tn", "balanced_accuracy"
    )


def error_moments(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all :func:`regression_scores` except median absolute error in a single scan."""
    error = F.col("label") - F.col("predicted")
    variance = F.when(F.min("label") < F.max("label"), F.var_pop("label"))
    mse = F.avg(error * error)
    return predictions.groupBy(*by).agg(
        F.count(error).alias("row_count"),
        (1 - F.try_divide(mse, variance)).alias("r2"),
        (1 - F.try_divide(F.var_pop(error), variance)).alias("explained_variance"),
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    )


def regression_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute R squared, explained variance, MAE, exact median absolute error, MSE and RMSE."""
    moments_df = error_moments(predictions, by)
    error = F.col("label") - F.col("predicted")
    abs_errors_df = predictions.select(*by, F.abs(error).alias("value"))
    medians_df = exact_quantiles(abs_errors_df, by, {"median_ae": 0.5})
    return moments_df.join(medians_df, list(by), "left").select(
        *by, "row_count", *REGRESSION_METRICS
    )
