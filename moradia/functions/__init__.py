"""Column expressions used by the table jobs; all evaluate inside the JVM."""

from moradia.functions.bands import declared_band, income_band
from moradia.functions.dates import parse_date, to_date_column
from moradia.functions.masks import cpf_is_invalid
from moradia.functions.ratios import percent_half_up, ratio_or_null, ratio_or_zero

__all__ = [
    "cpf_is_invalid",
    "declared_band",
    "income_band",
    "parse_date",
    "percent_half_up",
    "ratio_or_null",
    "ratio_or_zero",
    "to_date_column",
]
