"""Date parsing for ``yyyyMMdd`` fields.

Three policies cover the ways the extract's dates are read:

* ``valid``    - a valid date, otherwise NULL.
* ``positive`` - NULL for blank, all zeros or anything invalid.
* ``required`` - ``1900-01-01`` for blank, NULL for zeros or anything invalid.

A valid date is exactly eight digits forming a calendar date whose year is 1753
or later (the first year the target database accepts).
``on_error='raise'`` fails the job instead of returning NULL for text that is
not blank, not zeros and not a valid date, naming the field but never the record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billweave.functions._col import as_col

MIN_YEAR = 1753
BLANK_DATE = "1900-01-01"
POLICIES = ("valid", "positive", "required")


def is_valid_date_text(c) -> Column:
    """True when the text is eight digits forming a date from year 1753 on."""
    c = as_col(c)
    return (
        c.rlike("^[0-9]{8}$")
        & (F.substring(c, 1, 4).try_cast("int") >= MIN_YEAR)
        & F.try_to_date(c, "yyyyMMdd").isNotNull()
    )


def parse_date(c, policy: str = "valid", on_error: str = "null", field: str = "date") -> Column:
    """Read a trimmed ``yyyyMMdd`` slice as a ``DateType`` under ``policy``."""
    if policy not in POLICIES:
        raise ValueError(f"unknown date policy {policy!r}; expected one of {POLICIES}")
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    c = as_col(c)
    valid = is_valid_date_text(c)
    parsed = F.when(valid, F.try_to_date(c, "yyyyMMdd"))
    if policy == "required":
        parsed = F.when(c == "", F.lit(BLANK_DATE).cast("date")).otherwise(parsed)
    if on_error == "raise":
        bad = ~valid & (c != "") & ~c.rlike("^0+$")
        parsed = F.when(bad, F.raise_error(F.lit(f"invalid date in field {field}")).cast("date")).otherwise(parsed)
    return parsed
