"""Test credit aggregations and their job outputs on handcrafted data."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tablewright.plans.credit.applications import application_features
from tablewright.sources.outputs import OutputFolder
from tests.support import load, read_csv_folder, write_rows


def make_statement(contract_id, month, status, **extra_fields):
    required_fields = {
        "sk_id_prev": contract_id,
        "sk_id_curr": 1,
        "months_balance": month,
    }
    return {**required_fields, "name_contract_status": status, **extra_fields}


# Applicant 1 has every kind of history, 2 has only closed or unreported credits, and 3 has none.
TABLES = {
    "applications": [
        {
            "sk_id_curr": applicant_id,
            "amt_annuity": 10.0,
            "amt_income_total": 100.0,
            "organization_type": organization_type,
        }
        for applicant_id, organization_type in [
            (1, "Trade: type 3"),
            (2, "Police"),
            (3, None),
        ]
    ],
    "bureau": [
        {
            "sk_id_bureau": 10,
            "sk_id_curr": 1,
            "credit_active": "Active",
            "credit_type": "Car loan",
        },
        {
            "sk_id_bureau": 20,
            "sk_id_curr": 2,
            "credit_active": "Closed",
            "amt_annuity": 7.0,
        },
    ],
    "bureau_balance": [
        {"sk_id_bureau": bureau_id, "months_balance": month, "status": status}
        for bureau_id, month, status in [
            (10, -2, "0"),
            (10, -1, "C"),
            (10, -1, "C"),
            (99, -1, "X"),
        ]
    ],
    "previous_application": [
        {
            "sk_id_prev": 100,
            "sk_id_curr": 1,
            "amt_annuity": 5.0,
            "name_portfolio": "POS",
        },
        {
            "sk_id_prev": 101,
            "sk_id_curr": 1,
            "amt_annuity": 20.0,
            "name_portfolio": "Cash",
        },
        {"sk_id_prev": 200, "sk_id_curr": 2},
    ],
    "pos_cash_balance": [
        make_statement(100, -3, "Signed", cnt_instalment_future=9.0),
        make_statement(100, -2, "Active", cnt_instalment_future=8.0),
        make_statement(100, -1, None),
    ],
    "credit_card_balance": [make_statement(100, -1, "Active")],
    "installments_payments": [
        {"sk_id_prev": 200, "sk_id_curr": 2, "num_instalment_number": 1}
    ],
}


@pytest.fixture(scope="module")
def by_hand(tiny_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        write_rows(data_dir, tiny_data, name, rows)
    return data_dir


def list_data_files(output_dir):
    return {
        path.parent.name: path.name for path in sorted(output_dir.glob("*/*.parquet"))
    }


def test_stage_is_rebuilt_when_input_changes(spark, tmp_path):
    output = OutputFolder(spark, tmp_path / "output")
    source = tmp_path / "source"
    source.write_text("first")
    assert output.stage("numbers", [str(source)], lambda: spark.range(1)).count() == 1
    assert output.stage("numbers", [str(source)], lambda: spark.range(2)).count() == 1
    source.write_text("second")
    assert output.stage("numbers", [str(source)], lambda: spark.range(2)).count() == 2


def test_application_export_preserves_columns_and_groups_organization_types(
    spark, by_hand, tmp_path
):
    application_features(spark, by_hand, tmp_path)
    export = read_csv_folder(tmp_path / "application_features.csv")
    assert set(load(by_hand, "applications")) < set(export)
    assert set(export["organization_type"].dropna()) == {"Trade", "Government"}
