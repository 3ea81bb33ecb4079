"""Load time stamps."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def load_timestamp(as_of=None) -> Column:
    """One load time for every row of a load: ``as_of`` when given, else the session clock.

    The value is a ``timestamp_ntz`` (wall-clock time without a zone), like
    the note table it feeds.
    """
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of)
    return F.lit(as_of).cast("timestamp_ntz")
