"""Amounts, integers and suffix formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billweave.functions._col import as_col

MONEY = "decimal(19,4)"
SIGNED_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DIGITS = r"^[0-9]+\z"


def is_signed_decimal(c) -> Column:
    """Literal decimal with an optional leading sign, at most one point and a digit.

    ``+00000123.45`` and ``-5`` qualify; ``123.45-``, ``$1,204.50`` and ``12O.00`` do not.
    """
    return as_col(c).rlike(SIGNED_DECIMAL)


def is_digits(c) -> Column:
    """True when the text is one or more ASCII digits."""
    return as_col(c).rlike(DIGITS)


def to_amount(c, type_: str = MONEY, on_error: str = "null", field: str = "amount") -> Column:
    """Read a signed literal decimal as ``type_``; blank is 0.

    Other text is NULL, or fails the job when ``on_error='raise'``.
    """
    c = as_col(c)
    value = (
        F.when(c == "", F.lit(0).cast(type_))
        .when(is_signed_decimal(c), c.try_cast(type_))
    )
    if on_error == "raise":
        value = F.when(
            (c != "") & ~is_signed_decimal(c),
            F.raise_error(F.lit(f"unreadable amount in field {field}")).cast(type_),
        ).otherwise(value)
    return value


def to_integer(c, type_: str = "int") -> Column:
    """Digits as an integer type; blank is 0 and other text NULL."""
    c = as_col(c)
    return F.when(c == "", F.lit(0).cast(type_)).when(is_digits(c), c.try_cast(type_))


def format_suffix(n) -> Column:
    """Four-character suffix: the last four characters of ``'000' + n``.

    7 gives ``'0007'``, 9999 ``'9999'`` and 10000 wraps to ``'0000'``.
    """
    return F.right(F.concat(F.lit("000"), as_col(n).cast("string")), F.lit(4))


def pre_discount_allowed(allowed, ppo_discount, type_: str = MONEY) -> Column:
    """Allowed amount before the network discount, cast back to the money type."""
    return (as_col(allowed) + as_col(ppo_discount)).cast(type_)
