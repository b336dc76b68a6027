"""Column expressions used across the queries."""

from bosun.functions.scalars import (
    FIELD_BLANKS,
    NO_TYPE_LABEL,
    all_not_null,
    any_null,
    clean_field,
    days_between,
    decimal_or_null,
    full_name,
    haversine_m,
    key_text,
    split_parts,
    strict_date,
    unit_vector,
    value_text,
)

__all__ = [
    "FIELD_BLANKS",
    "NO_TYPE_LABEL",
    "all_not_null",
    "any_null",
    "clean_field",
    "days_between",
    "decimal_or_null",
    "full_name",
    "haversine_m",
    "key_text",
    "split_parts",
    "strict_date",
    "unit_vector",
    "value_text",
]
