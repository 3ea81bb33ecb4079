"""Column transforms used by the parsers and load jobs.

Everything here returns a native Spark ``Column``; nothing runs in Python per row.
"""

from billweave.functions.text import (
    compose_text,
    default_if_null,
    fit_width,
    null_if_sentinel,
    slice_field,
    space_key,
    strip_chars,
    text_key,
)
from billweave.functions.dates import is_valid_date_text, parse_date
from billweave.functions.numbers import (
    format_suffix,
    is_digits,
    is_signed_decimal,
    pre_discount_allowed,
    to_amount,
    to_integer,
)
from billweave.functions.codes import classify_form, join_reason_codes
from billweave.functions.clock import load_timestamp

__all__ = [
    "classify_form",
    "compose_text",
    "default_if_null",
    "fit_width",
    "format_suffix",
    "is_digits",
    "is_signed_decimal",
    "is_valid_date_text",
    "join_reason_codes",
    "load_timestamp",
    "null_if_sentinel",
    "parse_date",
    "pre_discount_allowed",
    "slice_field",
    "space_key",
    "strip_chars",
    "text_key",
    "to_amount",
    "to_integer",
]
