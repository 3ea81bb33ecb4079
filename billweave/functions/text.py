"""Text column transforms: fixed-width slices, cleaning, widths and keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billweave.functions._col import as_col


def is_single_byte(c) -> Column:
    """True when every character of the text is one UTF-8 byte (plain ASCII)."""
    c = as_col(c)
    return F.octet_length(c) == F.length(c)


def slice_field(c, start: int, length: int, byte_view=None, single_byte=None) -> Column:
    """Characters ``start .. start+length-1`` (1-based) with spaces trimmed at both ends.

    A record shorter than the slice gives ``''``, never NULL; only tabs,
    carriage returns and other characters survive the trim.

    Character positions in UTF-8 text can only be found by scanning from the
    start, a pass over the whole record per slice. When ``byte_view`` and
    ``single_byte`` are given (see ``operators.records.with_byte_view``), the
    slice is cut from a fixed-width byte form instead: the UTF-8 bytes of an
    ASCII record, where bytes and characters coincide, or the UTF-32 form
    (four bytes per character) of any other record.
    """
    c = as_col(c)
    if byte_view is None:
        return F.trim(F.substring(c, start, length))
    b = as_col(byte_view)
    ascii_cut = F.substring(b, start, length).cast("string")
    wide_cut = F.decode(F.substring(b, 4 * start - 3, 4 * length), "UTF-32")
    return F.trim(F.when(as_col(single_byte), ascii_cut).otherwise(wide_cut))


def strip_chars(c, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars`` (hyphens in codes and tax ids)."""
    return F.translate(as_col(c), chars, "")


def null_if_sentinel(c, sentinel: str) -> Column:
    """NULL when the value equals ``sentinel`` (``'00'`` modifiers, ``'000'`` codes); blanks stay ``''``."""
    c = as_col(c)
    return F.when(c == F.lit(sentinel), F.lit(None).cast("string")).otherwise(c)


def fit_width(c, n: int) -> Column:
    """Truncate text to at most ``n`` characters, as a fixed-width target column does."""
    return F.left(as_col(c), F.lit(n))


def compose_text(*parts) -> Column:
    """Concatenate columns (names or ``Column``s); any NULL part makes the result NULL.

    Literal pieces such as ``' '`` are passed as ``F.lit(' ')``.
    """
    return F.concat(*[as_col(p) for p in parts])


def default_if_null(c, value) -> Column:
    """Replace NULL by ``value``."""
    return F.coalesce(as_col(c), value if isinstance(value, Column) else F.lit(value))


def text_key(c) -> Column:
    """Comparison key for identifiers: case-insensitive and blind to trailing spaces.

    Joins, groupings and de-duplications of names, claim numbers and accounts
    use this key, while the original spelling is carried alongside.
    """
    return F.upper(F.rtrim(as_col(c)))


def space_key(c) -> Column:
    """Key that ignores case, surrounding spaces and repeated inner spaces."""
    return F.upper(F.regexp_replace(F.trim(as_col(c)), " +", " "))
