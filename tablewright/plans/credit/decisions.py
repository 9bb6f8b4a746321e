"""Threshold-based credit decisions and a fixed scorecard for estimating default probabilities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even, sigmoid
from tablewright.functions.text import map_values
from tablewright.ml.stages import Stage
from tablewright.plans import job
from tablewright.plans.credit.applications import KEY
from tablewright.plans.credit.coverage import (
    FULL_HISTORY,
    NO_HISTORY,
    with_history_cohort,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_table

# A probability above the cohort's threshold predicts payment issues.
THRESHOLDS = {FULL_HISTORY: 0.53, NO_HISTORY: 0.47}
DECISION_COLUMNS = (
    "payment_issue_probability",
    "best_threshold",
    "result_for_threshold",
)

# Coefficients for the log-odds of payment issues, given the external scores.
SCORECARD_INTERCEPT = 3.5
SCORECARD_WEIGHTS = {"ext_source_1": -2.0, "ext_source_2": -2.5, "ext_source_3": -2.5}
NEUTRAL_SCORE = 0.5


class Scorecard(Stage):
    """A logistic model with fixed ``intercept`` and ``weights``. Nulls are imputed as ``fill``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        log_odds = F.lit(self["intercept"])
        for name, weight in self["weights"].items():
            log_odds += weight * F.coalesce(name, F.lit(self["fill"]))
        probabilities = F.array(1 - sigmoid(log_odds), sigmoid(log_odds))
        prediction = (round_half_even(log_odds, 9) > 0).cast("int")
        return df.withColumns({"probabilities": probabilities, "predicted": prediction})


def with_decision(scored_df: DataFrame) -> DataFrame:
    """Flag rows whose probability, rounded to three decimals, exceeds ``best_threshold``."""
    probability = round_half_even(F.get("probabilities", 1), 3)
    above_threshold = probability > F.col("best_threshold")
    result = F.when(above_threshold, "Payment Issues").when(
        ~above_threshold, "No Payment Issues"
    )
    return scored_df.withColumns(
        {
            "payment_issue_probability": probability,
            "predicted": above_threshold.cast("int"),
            "result_for_threshold": result,
        }
    )


class Decision(Stage):
    """The final stage of a default-risk model. Applies the ``threshold`` saved with the model."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_decision(df.withColumn("best_threshold", F.lit(self["threshold"])))


def build_external_scorecard() -> Scorecard:
    """Build the scorecard based on the three external scores."""
    return Scorecard(
        intercept=SCORECARD_INTERCEPT, weights=SCORECARD_WEIGHTS, fill=NEUTRAL_SCORE
    )


def build_scorecard_model(cohort: str) -> PipelineModel:
    """Build a drop-in replacement for a trained model from the scorecard and cohort threshold."""
    return PipelineModel(
        [build_external_scorecard(), Decision(threshold=THRESHOLDS[cohort])]
    )


@job
def scorecard_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each application with the scorecard and apply its cohort's threshold, if defined."""
    applications_df = read_table(spark, data_dir, "applications").select(
        KEY, *SCORECARD_WEIGHTS
    )
    scored_df = build_external_scorecard().transform(
        with_history_cohort(applications_df, data_dir)
    )
    decisions_df = with_decision(
        scored_df.withColumn("best_threshold", map_values("cohort", THRESHOLDS))
    )
    output = OutputFolder(spark, output_dir)
    return output.table(
        "scorecard_decisions", decisions_df.select(KEY, "cohort", *DECISION_COLUMNS)
    )
