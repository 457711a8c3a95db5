"""Column expressions built only from Spark built-ins, so they stay in codegen."""

from paymart.functions.ages import age_band, age_band_rule_sets, age_band_rules
from paymart.functions.keys import null_default, surrogate_key
from paymart.functions.labels import normalize_category, trim_spaces
from paymart.functions.money import parse_count, parse_locale_amount
from paymart.functions.periods import (
    is_six_digits,
    is_valid_month,
    period_month,
    period_quarter,
    period_year,
    within,
)

__all__ = [
    "age_band",
    "age_band_rule_sets",
    "age_band_rules",
    "is_six_digits",
    "is_valid_month",
    "normalize_category",
    "null_default",
    "parse_count",
    "parse_locale_amount",
    "period_month",
    "period_quarter",
    "period_year",
    "surrogate_key",
    "trim_spaces",
    "within",
]
