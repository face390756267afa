"""Column expressions used across the cleaning, model and report layers."""

from tenderscope.functions.scalars import (
    award_month,
    award_quarter,
    award_year,
    boolean_to_yn,
    cap_value,
    clean_value,
    competition_level,
    covid_period,
    cpv_category_name,
    cpv_display_label,
    cpv_display_name,
    cpv_division,
    date_to_iso,
    first_country_token,
    missing_token_to_null,
    nan_to_null,
    parse_dmy_date,
    positive_or_null,
    procedure_category,
    round_half_up,
    safe_percent,
    scale_and_round,
    strip_space,
    value_band,
    yn_to_boolean,
)
from tenderscope.functions.statistics import chi_square_tail

__all__ = [
    "award_month",
    "award_quarter",
    "award_year",
    "boolean_to_yn",
    "cap_value",
    "chi_square_tail",
    "clean_value",
    "competition_level",
    "covid_period",
    "cpv_category_name",
    "cpv_display_label",
    "cpv_display_name",
    "cpv_division",
    "date_to_iso",
    "first_country_token",
    "missing_token_to_null",
    "nan_to_null",
    "parse_dmy_date",
    "positive_or_null",
    "procedure_category",
    "round_half_up",
    "safe_percent",
    "scale_and_round",
    "strip_space",
    "value_band",
    "yn_to_boolean",
]
