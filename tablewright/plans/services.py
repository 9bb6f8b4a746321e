"""Scoring service names and their request schemas."""

from __future__ import annotations

from tablewright.operators.requests import Field

ACCEPTANCE = "acceptance"
FULL_HISTORY = "default_full_history"
NO_HISTORY = "default_no_history"

# JSON keys as sent by callers. Lowercased, they match the feature names of the service's model.
SERVICE_FIELDS = {
    ACCEPTANCE: (
        Field("Amount Requested", "integer", required=True, alias="Amount_Requested"),
        Field("Risk_Score", "integer", required=True),
        Field("Employment Length", "text", required=True, alias="Employment_Length"),
        Field("dti", required=True),
    ),
    FULL_HISTORY: (
        Field("EXT_SOURCE_1"),
        Field("EXT_SOURCE_2"),
        Field("EXT_SOURCE_3"),
        Field("AMT_GOODS_PRICE"),
        Field("AMT_ANNUITY_CREDIT_ratio"),
        Field("AMT_ANNUITY_CREDIT_ratio_prev"),
        Field("AMT_GOODS_PRICE_CREDIT_ratio_prev"),
        Field("AMT_CREDIT_DEBT_LIMIT_RATIO"),
        Field("DAYS_FIRST_DUE"),
        Field("DAYS_LAST_DUE_1ST_VERSION"),
        Field("HOUR_APPR_PROCESS_START_prev"),
        Field("SELLERPLACE_AREA"),
        Field("TERM_ACTUAL_months"),
        Field("int_rate"),
        Field("int_rate_plain"),
        Field("int_rate_plain_diff", alias="int_rate_plain_dif"),
    ),
    NO_HISTORY: (
        Field("DAYS_BIRTH", "integer"),
        Field("DAYS_EMPLOYED", "integer"),
        Field("DAYS_ID_PUBLISH", "integer"),
        Field("DAYS_LAST_PHONE_CHANGE", "integer"),
        Field("DAYS_REGISTRATION", "integer"),
        Field("HOUR_APPR_PROCESS_START", "integer"),
        Field("EXT_SOURCE_1"),
        Field("EXT_SOURCE_2"),
        Field("EXT_SOURCE_3"),
        Field("EXT_RATIO"),
        Field("EXT_SUM2"),
        Field("AMT_ANNUITY_CREDIT_ratio"),
        Field("AMT_INCOME_TOTAL"),
        Field("APARTMENTS_MODE"),
        Field("BASEMENTAREA_MODE"),
        Field("LANDAREA_MODE"),
        Field("LIVINGAPARTMENTS_MODE"),
        Field("LIVINGAREA_MODE"),
        Field("NONLIVINGAREA_MODE"),
        Field("YEARS_BUILD_MODE"),
        Field("ENTRANCES_AVG"),
        Field("FLOORSMIN_AVG"),
        Field("NONLIVINGAPARTMENTS_AVG"),
        Field("YEARS_BEGINEXPLUATATION_AVG"),
        Field("COMMONAREA_MEDI"),
        Field("OWN_CAR_AGE"),
        Field("REGION_POPULATION_RELATIVE"),
        Field("building_avg"),
        Field("dti"),
    ),
}


def request_columns(service: str) -> tuple[str, ...]:
    """Return the names of the typed columns that a service's requests are parsed into."""
    return tuple(field.column for field in SERVICE_FIELDS[service])
