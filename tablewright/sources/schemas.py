"""Schemas of the raw tables, with columns in file order."""

from __future__ import annotations

from collections.abc import Mapping

from tablewright.functions.columns import quoted

# Measures of an applicant's building; each has one column per suffix in BUILDING_FORMS.
BUILDING_MEASURES = (
    "apartments",
    "basementarea",
    "years_beginexpluatation",
    "years_build",
    "commonarea",
    "elevators",
    "entrances",
    "floorsmax",
    "floorsmin",
    "landarea",
    "livingapartments",
    "livingarea",
    "nonlivingapartments",
    "nonlivingarea",
)
BUILDING_FORMS = ("avg", "mode", "medi")
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
DOCUMENT_FLAGS = tuple(f"flag_document_{number}" for number in range(2, 22))
BUREAU_ENQUIRIES = tuple(
    f"amt_req_credit_bureau_{period}"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)


def _build_column_types(*column_groups: tuple[str, str]) -> dict[str, str]:
    """Build a column-to-type mapping from (data type, space-separated column names) pairs."""
    return {name: dtype for dtype, names in column_groups for name in names.split()}


_STATEMENT_LEADING_COLUMNS = (
    ("bigint", "sk_id_prev sk_id_curr"),
    ("int", "months_balance"),
    ("string", "name_contract_status"),
    ("int", "sk_dpd sk_dpd_def"),
)

COLUMN_TYPES = {
    "applications": _build_column_types(
        ("bigint", "sk_id_curr"),
        ("int", "target"),
        ("string", "name_contract_type code_gender flag_own_car flag_own_realty"),
        ("int", "cnt_children"),
        ("double", "amt_income_total amt_credit amt_annuity amt_goods_price"),
        ("string", "name_type_suite name_income_type name_education_type"),
        ("string", "name_family_status name_housing_type"),
        ("double", "region_population_relative"),
        ("int", "days_birth days_employed"),
        ("double", "days_registration"),
        ("int", "days_id_publish"),
        ("double", "days_last_phone_change own_car_age"),
        ("string", "occupation_type"),
        ("int", "hour_appr_process_start"),
        ("string", "organization_type"),
        ("double", " ".join(EXTERNAL_SCORES)),
        *[
            ("double", f"{name}_{suffix}")
            for suffix in BUILDING_FORMS
            for name in BUILDING_MEASURES
        ],
        (
            "string",
            "fondkapremont_mode housetype_mode wallsmaterial_mode emergencystate_mode",
        ),
        ("int", " ".join(DOCUMENT_FLAGS)),
        ("double", " ".join(BUREAU_ENQUIRIES)),
    ),
    "bureau": _build_column_types(
        ("bigint", "sk_id_bureau sk_id_curr"),
        ("string", "credit_active credit_currency credit_type"),
        ("int", "days_credit credit_day_overdue cnt_credit_prolong"),
        (
            "double",
            "days_credit_enddate days_enddate_fact amt_annuity amt_credit_max_overdue",
        ),
        ("double", "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit"),
        ("double", "amt_credit_sum_overdue"),
    ),
    "bureau_balance": _build_column_types(
        ("bigint", "sk_id_bureau"), ("int", "months_balance"), ("string", "status")
    ),
    "previous_application": _build_column_types(
        ("bigint", "sk_id_prev sk_id_curr"),
        (
            "string",
            "name_contract_type name_contract_status name_payment_type name_type_suite",
        ),
        (
            "string",
            "name_client_type name_portfolio name_product_type name_yield_group",
        ),
        ("string", "weekday_appr_process_start flag_last_appl_per_contract"),
        ("int", "hour_appr_process_start days_decision sellerplace_area"),
        (
            "double",
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        (
            "double",
            "cnt_payment rate_interest_primary days_first_due days_last_due_1st_version",
        ),
    ),
    "pos_cash_balance": _build_column_types(
        *_STATEMENT_LEADING_COLUMNS, ("double", "cnt_instalment cnt_instalment_future")
    ),
    "credit_card_balance": _build_column_types(
        *_STATEMENT_LEADING_COLUMNS,
        ("double", "cnt_instalment_mature_cum amt_balance amt_credit_limit_actual"),
        ("double", "amt_payment_current"),
        (
            "double",
            "amt_drawings_current amt_drawings_atm_current amt_drawings_pos_current",
        ),
        (
            "double",
            "cnt_drawings_current cnt_drawings_atm_current cnt_drawings_pos_current",
        ),
    ),
    "installments_payments": _build_column_types(
        ("bigint", "sk_id_prev sk_id_curr"),
        ("double", "num_instalment_version"),
        ("int", "num_instalment_number"),
        ("double", "days_instalment days_entry_payment amt_instalment amt_payment"),
    ),
    "scoring_requests": _build_column_types(
        ("bigint", "request_id"),
        ("timestamp_ntz", "received_at"),
        ("string", "service body"),
    ),
}

CREDIT_TABLES = (
    "applications",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
