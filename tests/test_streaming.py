"""Streaming results are independent of batch boundaries, arrival order, replays and restarts."""

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.plans.credit.coverage import STATEMENT_TABLES
from tablewright.plans.credit.decisions import SCORECARD_WEIGHTS, build_scorecard_model
from tablewright.plans.credit.default_models import SERVICE_COHORTS
from tablewright.plans.scoring.validation import judge_requests, read_requests
from tablewright.streaming import batches, scoring
from tablewright.streaming.statements import (
    PRECEDENCE_COLUMNS,
    ContractStateTable,
    merge_new_deliveries,
)
from tests.support import assert_same_rows, load, write_rows


def copy_part_file(data_dir, table_name, part_index, target_dir):
    """Copy one of a `rough_data` table's three Parquet part files into the target directory."""
    target_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet/part-{part_index}.parquet"
    )
    pq.write_table(
        arrow_table, target_dir / f"{len(list(target_dir.iterdir()))}.parquet"
    )


def remove_last_commit(output_dir):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = next(output_dir.glob("progress/*/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, rough_data, tmp_path
):
    input_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    for part_index in (1, 2):
        copy_part_file(rough_data, "scoring_requests", part_index, input_dir)
    scoring.answer_new_requests(spark, input_dir, output_dir)
    remove_last_commit(output_dir)
    for part_index in (0, 1):
        copy_part_file(rough_data, "scoring_requests", part_index, input_dir)
    actual_df = scoring.answer_new_requests(spark, input_dir, output_dir)

    validated_rows = judge_requests(
        read_requests(spark, rough_data), SERVICE_COHORTS
    ).collect()
    expected = []
    for row in (row for row in validated_rows if row.verdict == "ok"):
        terms = [
            weight * (0.5 if row[feature] is None else row[feature])
            for feature, weight in SCORECARD_WEIGHTS.items()
        ]
        probability = round(1 / (1 + math.exp(-3.5 - sum(terms))), 3)
        threshold = 0.53 if row.service == "default_full_history" else 0.47
        result = "Payment Issues" if probability > threshold else "No Payment Issues"
        expected.append((row.request_id, row.service, probability, threshold, result))
    assert sorted(actual_df.collect()) == sorted(expected)
    quarantined_ids = pd.read_parquet(output_dir / "quarantine" / "streamed_requests")[
        "request_id"
    ]
    assert sorted(quarantined_ids) == sorted(
        row.request_id for row in validated_rows if row.verdict != "ok"
    )


def test_retries_are_deduplicated_before_reaching_state_store(
    spark, tiny_data, tmp_path
):
    # These requests are synthetic.
    requests = [
        {"request_id": request_id, "service": "default_no_history", "body": "{}"}
        for request_id in [1] * 5_000 + [2, 3]
    ]
    write_rows(tmp_path / "arrivals", tiny_data, "scoring_requests", requests)
    models = {
        service: build_scorecard_model(cohort)
        for service, cohort in SERVICE_COHORTS.items()
    }
    query = scoring.start_scoring(
        spark, tmp_path / "arrivals", tmp_path / "output", models
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numRowsUpdated,
        state_operator.customMetrics["numDroppedDuplicateRows"],
    ) == (3, 0)
    assert scoring.read_responses(spark, tmp_path / "output").count() == 3


def test_contract_state_merge_is_idempotent_and_recovers_from_failure(
    spark, rough_data, tmp_path
):
    deliveries_dir = tmp_path / "deliveries"
    output_dir = tmp_path / "output"

    def write_delivery(delivery_name, part_index):
        for table_name in STATEMENT_TABLES.values():
            copy_part_file(
                rough_data,
                table_name,
                part_index,
                deliveries_dir / delivery_name / table_name,
            )

    write_delivery("2024-03", 2)
    initial_rows = sorted(
        merge_new_deliveries(spark, deliveries_dir, output_dir).collect()
    )
    state_table = ContractStateTable(spark, output_dir)
    failing_df = state_table.current().withColumn(
        "sk_dpd", F.raise_error("lost on purpose").cast("int")
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost on purpose"):
        state_table.merge("2024-01", failing_df)
    assert sorted(state_table.current().collect()) == initial_rows

    for delivery_name, part_index in (
        ("2024-01", 0),
        ("2024-02", 1),
        ("2024-02-again", 1),
        ("_unfinished", 0),
    ):
        write_delivery(delivery_name, part_index)
    actual_df = merge_new_deliveries(spark, deliveries_dir, output_dir)
    assert state_table.merged_deliveries() == [
        "2024-03",
        "2024-01",
        "2024-02",
        "2024-02-again",
    ]
    statements = pd.concat(
        load(rough_data, table_name).assign(product=product)
        for product, table_name in STATEMENT_TABLES.items()
    )
    sorted_statements = statements.sort_values(
        list(PRECEDENCE_COLUMNS), na_position="first"
    )
    assert_same_rows(
        actual_df,
        sorted_statements.drop_duplicates(["product", "sk_id_prev"], keep="last")[
            actual_df.columns
        ],
    )


def test_merge_writes_only_contracts_in_delivery(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_SNAPSHOT", 3)
    state_table = ContractStateTable(spark, tmp_path)
    constant_exprs = [
        "'pos' AS product",
        "1L AS sk_id_curr",
        "'A' AS name_contract_status",
        "0 AS sk_dpd",
    ]
    for num_contracts, month in ((5, -3), (2, -1), (1, -2)):
        updates_df = spark.range(num_contracts).selectExpr(
            "id sk_id_prev", f"{month} months_balance", *constant_exprs
        )
        state_table.merge(f"month{month}", updates_df)
    assert len(pd.read_parquet(tmp_path / "contract_states" / "changes")) == 5 + 2 + 1
    months = state_table.current().sort("sk_id_prev").toPandas()["months_balance"]
    assert list(months) == [-1, -1, -3, -3, -3]
