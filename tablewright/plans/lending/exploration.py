"""Exploratory loan analysis: summary statistics, distributions, outliers and nearest neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import date_parts
from tablewright.ml.preparation import FeatureRoles, fit_encoder
from tablewright.operators import profiling
from tablewright.operators.categories import value_counts
from tablewright.operators.cleaning import drop_incomplete_rows
from tablewright.operators.distributions import histogram
from tablewright.operators.neighbours import Distance, NeighbourIndex, as_points
from tablewright.operators.quantiles import filter_within_quantiles
from tablewright.operators.reshaping import union_tagged
from tablewright.plans import job
from tablewright.plans.lending.columns import (
    CREDIT_FILE_COLUMNS,
    DAY_PATTERN,
    MONTH_PATTERN,
)
from tablewright.sources.tables import read_raw, read_table

TRIMMED_MEASURES = ("loan_amnt", "int_rate", "annual_inc", "dti", "revol_util")
REDUNDANT_COLUMN_PAIRS = (
    ("loan_amnt", "funded_amnt"),
    ("loan_amnt", "funded_amnt_inv"),
    ("fico_range_high", "fico_range_low"),
    ("last_fico_range_high", "last_fico_range_low"),
    ("last_fico_range_high", "fico_range_high"),
)
RARE_TITLE_THRESHOLD = 10
SIMILAR_LOAN_COUNT = 5
# In twelve dimensions a block's boundary is much closer than the points it contains, so blocks
# beyond this fraction of the search radius rarely contain a neighbour.
SIMILARITY_RADIUS = 0.55


@job
def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric loan column."""
    return profiling.describe_numeric(read_table(spark, data_dir, "accepted_loans"))


@job
def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, cardinality and mode for each string column in both loan tables."""
    profiles = {
        table: profiling.describe_categorical(read_raw(spark, data_dir, table))
        for table in ("accepted_loans", "rejected_loans")
    }
    return union_tagged(profiles, "table_name")


@job
def column_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and by how much similar columns differ, to identify redundant ones."""
    loans = read_table(spark, data_dir, "accepted_loans")
    return profiling.count_column_differences(loans, REDUNDANT_COLUMN_PAIRS)


@job
def title_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected applications by loan title, grouping rare titles together."""
    rejected = read_raw(spark, data_dir, "rejected_loans")
    counts = value_counts(rejected, "loan_title", RARE_TITLE_THRESHOLD)
    return counts.withColumnsRenamed({"level": "title", "level_count": "title_count"})


@job
def loan_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted loans and deduplicated rejections per month to show acceptance rate drift.

    Applications with an unparseable date are counted in a row with null year and month.
    """
    accepted = drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"), ["loan_amnt"]
    )
    rejected = read_table(spark, data_dir, "rejected_loans").distinct()
    months_by_status = {
        "accepted": accepted.select(
            date_parts("issue_d", MONTH_PATTERN).alias("applied")
        ),
        "rejected": rejected.select(
            date_parts("application_date", DAY_PATTERN).alias("applied")
        ),
    }
    counts = {
        status: F.count_if(F.col("app_status") == status) for status in months_by_status
    }
    return (
        union_tagged(months_by_status, "app_status")
        .groupBy("applied.year", "applied.month")
        .agg(
            *[count.alias(f"{status}_count") for status, count in counts.items()],
            (counts["accepted"] / F.count("*")).alias("acceptance_rate"),
        )
    )


@job
def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an interest rate histogram for each loan term, using shared bins."""
    loans = drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"), ["term"]
    )
    return histogram(loans.select("term", F.col("int_rate").alias("value")), ["term"])


@job
def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep loans strictly between the 5% and 95% quantiles on all five measures."""
    loans = read_table(spark, data_dir, "accepted_loans").select(
        "id", *TRIMMED_MEASURES
    )
    return filter_within_quantiles(loans, TRIMMED_MEASURES)


@job
def approx_nearest_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's five approximate nearest neighbours by credit file, and their mean rate."""
    loans = drop_incomplete_rows(
        read_table(spark, data_dir, "accepted_loans"),
        ["int_rate", *CREDIT_FILE_COLUMNS],
    )
    encoder = fit_encoder(loans, FeatureRoles(CREDIT_FILE_COLUMNS), fill="mean")
    points = as_points(
        encoder.transform(loans), "id", F.col("feature_values"), "int_rate"
    )
    index = NeighbourIndex(points, SIMILAR_LOAN_COUNT)
    return index.nearest(
        points, Distance(), skip_self=True, reach=SIMILARITY_RADIUS
    ).select(
        "id",
        F.col("rank").alias("neighbour_rank"),
        "neighbour_id",
        "distance",
        F.col("value").alias("neighbour_rate"),
        F.avg("value").over(Window.partitionBy("id")).alias("estimated_rate"),
    )
