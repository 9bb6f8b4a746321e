"""Compare request validation with Python's JSON parser. All bodies defined here are synthetic."""

import json
import math
import re
from datetime import datetime

import pandas as pd
import pytest

from tablewright.plans.credit.decisions import with_decision
from tablewright.plans.scoring.validation import validate_requests
from tablewright.plans.services import SERVICE_FIELDS
from tablewright.runtime import create_small_dataframe
from tests.support import load, write_rows

NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
EDGE_CASE_VALUES = r"""
    700|700.0|700.5|7e2|1e-30|-0|0.0000001|1e400|1E20|9223372036854775807|9223372036854775808
    -9223372036854775808|"700"|"7e2"|"700.0"|" 700"|"+700"|"0700"|"700."|"12,5"|"NaN"|""|"null"
    "7"|true|null|[700]|[]|{"value": 700}|{"a": 1, "a": 2}|NaN|0700|123456789.123456789012
""".replace("\n    ", "|").strip("|\n").split("|")


def cast_value(value, field_type):
    if field_type == "text":
        return value if isinstance(value, str) else None
    if isinstance(value, str) and NUMBER_PATTERN.fullmatch(value):
        value = json.loads(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if field_type == "number":
        return float(value)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


def reference_validate(service, body):
    if service not in SERVICE_FIELDS:
        return "unknown_service", None
    try:
        payload = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        payload = None
    if not isinstance(payload, dict):
        return "malformed", None
    fields = SERVICE_FIELDS[service]
    values = [payload.get(field.key, payload.get(field.alias)) for field in fields]
    if any(field.required and value is None for field, value in zip(fields, values)):
        return "missing_field", None
    parsed = [
        cast_value(value, field.kind)
        for field, value in zip(fields, values)
        if value is not None
    ]
    return ("wrong_type", None) if None in parsed else ("ok", parsed)


def assert_validation_matches_reference(spark, data_dir, output_dir):
    actual = {
        row.request_id: row[1:]
        for row in validate_requests(spark, data_dir, output_dir).collect()
    }
    requests = load(data_dir, "scoring_requests")
    assert set(actual) == set(requests["request_id"])
    for request_id, _, service, body in requests.values:
        verdict, parsed = reference_validate(service, body)
        inputs = parsed if parsed and service == "acceptance" else [None] * 4
        non_null_count = None if parsed is None else len(parsed)
        assert actual[request_id] == (service, verdict, non_null_count, *inputs), body


def test_sample_requests_are_validated_and_written_exactly_once(
    spark, medium_data, tmp_path
):
    assert_validation_matches_reference(spark, medium_data, tmp_path)
    output_dirs = [
        *(tmp_path / "requests").iterdir(),
        tmp_path / "quarantine" / "requests",
    ]
    written_ids = pd.concat(pd.read_parquet(path)["request_id"] for path in output_dirs)
    assert sorted(written_ids) == sorted(
        set(load(medium_data, "scoring_requests")["request_id"])
    )


def test_edge_case_values_match_reference_for_every_field_type(
    spark, tiny_data, tmp_path
):
    valid_fields = '"Amount_Requested": 1, "Risk_Score": 2, "Employment_Length": "1 year", "dti": 3'
    keys = ("Amount Requested", "Risk_Score", "Employment Length", "dti", "DTI")
    requests = [
        ("acceptance", f'{{{valid_fields}, "{key}": {value}}}')
        for key in keys
        for value in EDGE_CASE_VALUES
    ]
    requests += [("acceptance", f'{{"dti": {value}}}') for value in EDGE_CASE_VALUES]
    requests += [
        ("default_full_history", f'{{"int_rate_plain_dif": {value}}}')
        for value in EDGE_CASE_VALUES
    ]
    requests += [
        (service, body)
        for service in ("default_no_history", "other")
        for body in ("{}", None)
    ]
    rows = [
        {
            "request_id": request_id,
            "received_at": datetime(2024, 1, 1),
            "service": service,
            "body": body,
        }
        for request_id, (service, body) in enumerate(requests)
    ]
    write_rows(tmp_path, tiny_data, "scoring_requests", rows)
    assert_validation_matches_reference(spark, tmp_path, tmp_path / "output")


@pytest.mark.parametrize(
    ("chance", "result"), [(0.5304, "No Payment Issues"), (0.5306, "Payment Issues")]
)
def test_probability_is_rounded_before_threshold_comparison(spark, chance, result):
    schema = "probabilities array<double>, best_threshold double"
    scored_df = create_small_dataframe(spark, [([1 - chance, chance], 0.53)], schema)
    assert with_decision(scored_df).first().result_for_threshold == result
