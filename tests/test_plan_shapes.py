"""Query plans stay scalable for large tables, and skewed keys are reduced before a shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright import runtime
from tablewright.catalog import discover_jobs
from tablewright.operators.ordering import top_per_group
from tablewright.plans.credit import neighbour_search
from tests.support import settings

BUILT_IN_ONLY = """
    bureau_credit_features bureau_type_shares history_cohorts contract_history_alignment
    orphan_history head_to_head lineup_stats describe_numeric describe_categorical roc_pr_curves
    title_value_counts stratified_folds payment_delay_box_stats loan_label_codes
""".split()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_plan_avoids_cross_joins_broadcasts_single_partitions_and_udfs(
    spark, tiny_data, plan_of, monkeypatch, name
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", -1)
    plan = plan_of(discover_jobs()[name](spark, tiny_data))
    assert not re.search(
        "CartesianProduct|Broadcast|SinglePartition|Python|InArrow", plan
    )


@pytest.mark.usefixtures("many_partitions")
def test_voting_reuses_neighbour_search_partitioning(spark, plan_of):
    candidates_df = spark.range(60).selectExpr(
        "id % 6 AS id", "double(id) AS distance", "1D AS value"
    )
    labels_df = spark.range(6).selectExpr("5 - id AS id", "id % 2 AS target")
    votes_df = neighbour_search._compute_vote_probabilities(
        top_per_group(candidates_df, ["id"], ["distance"], 3), labels_df, 3
    )
    operators = re.findall(
        r"^\(\d+\) (Exchange|Generate)", plan_of(votes_df), re.MULTILINE
    )
    assert (
        operators == ["Exchange", "Exchange", "Generate", "Generate"]
        and votes_df.count() == 6 * 3 * 2
    )


def test_repartitions_only_when_cores_are_underutilized(spark, tmp_path, plan_of):
    num_cores = spark.sparkContext.defaultParallelism
    spark.range(100_000, numPartitions=1).write.parquet(str(tmp_path / "one_row_group"))
    with settings(spark, {"spark.sql.files.openCostInBytes": "1000"}):
        source_df = spark.read.parquet(str(tmp_path / "one_row_group"))
        repartitioned_df = runtime.repartition_if_underutilized(source_df, "id")
        assert (
            repartitioned_df.select(F.spark_partition_id()).distinct().count()
            == num_cores
        )
    assert "Exchange" not in plan_of(
        runtime.repartition_if_underutilized(spark.range(0, 999, 1, num_cores), "id")
    )
