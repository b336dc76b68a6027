"""Generic relational operators built from DataFrame operations."""

from bosun.operators.relational import (
    absent_rows,
    argmax_groups,
    divide,
    first_per_key,
    flag_match,
    insert_if_absent,
    span_point_join,
)

__all__ = [
    "absent_rows",
    "argmax_groups",
    "divide",
    "first_per_key",
    "flag_match",
    "insert_if_absent",
    "span_point_join",
]
