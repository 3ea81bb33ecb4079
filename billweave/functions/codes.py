"""Code-list transforms of the bill header and detail."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billweave.functions._col import as_col

FACILITY_FLAGS = ("IP", "OP")  # inpatient / outpatient flags that mark a facility bill


def classify_form(ipop_flag) -> Column:
    """``'UB04'`` for inpatient or outpatient facility bills (any case), else ``'HCFA'``."""
    return F.when(F.upper(as_col(ipop_flag)).isin(*FACILITY_FLAGS), F.lit("UB04")).otherwise(F.lit("HCFA"))


def join_reason_codes(cols) -> Column:
    """Join state reason codes in slot order.

    A code starting with ``'00'`` contributes nothing; any other code (blank
    included) contributes itself, preceded by a comma from the second slot on.
    Six blanks therefore give ``',,,,,'`` and a skipped first slot leaves a
    leading comma.
    """
    pieces = []
    for i, c in enumerate(cols):
        c = as_col(c)
        shown = c if i == 0 else F.concat(F.lit(","), c)
        pieces.append(F.when(c.startswith("00"), F.lit("")).otherwise(shown))
    return F.concat(*pieces)
