"""Column expressions. All of them are native Spark expressions, so they stay
inside whole-stage code generation and never raise on bad text, whatever the
session's ANSI setting."""

from strata.functions.dates import (
    date_piece,
    date_pieces,
    days_since,
    pad_key,
    parse_strict_date,
    utc_day,
)
from strata.functions.text import (
    name_part,
    parse_amount,
    row_digest,
    snake_case_name,
)

__all__ = [
    "date_piece",
    "date_pieces",
    "days_since",
    "name_part",
    "pad_key",
    "parse_amount",
    "parse_strict_date",
    "row_digest",
    "snake_case_name",
    "utc_day",
]
