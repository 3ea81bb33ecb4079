"""Column transforms on small literal frames, including odd inputs."""

import datetime as dt
from decimal import Decimal

import pytest

from billweave.functions import (
    classify_form,
    format_suffix,
    is_signed_decimal,
    join_reason_codes,
    null_if_sentinel,
    parse_date,
    slice_field,
    strip_chars,
    text_key,
    to_amount,
    to_integer,
)
from billweave.operators.records import BYTE_VIEW, SINGLE_BYTE, with_byte_view


def values(spark, rows, expr, schema="s string"):
    return [r[0] for r in spark.createDataFrame([(r,) for r in rows], schema).select(expr).collect()]


def test_slice_trims_spaces_only_and_is_blank_past_the_end(spark):
    rows = ["  AB  \tC", "xy", None]
    assert values(spark, rows, slice_field("s", 1, 6)) == ["AB", "xy", None]
    assert values(spark, rows, slice_field("s", 5, 4)) == ["\tC", "", None]


def test_byte_view_slices_equal_character_slices(spark):
    # made-up records mixing accented, non-Latin and plain text
    rows = ["JOSÉ  MUÑOZ   1 MAIN", "plain ascii text here", "ÅÄÖ😀xyz  abc", "", "é"]
    df = with_byte_view(spark.createDataFrame([(r,) for r in rows], "value string"))
    for start, length in [(1, 4), (3, 5), (5, 12), (20, 3), (1, 40)]:
        got = [r[0] for r in df.select(slice_field("value", start, length, BYTE_VIEW, SINGLE_BYTE)).collect()]
        want = [r[0] for r in df.select(slice_field("value", start, length)).collect()]
        assert got == want
        assert want == [v[start - 1 : start - 1 + length].strip(" ") for v in rows]


def test_strip_and_sentinels(spark):
    assert values(spark, ["12345-6789-01"], strip_chars("s", "-")) == ["12345678901"]
    assert values(spark, ["00", "25", ""], null_if_sentinel("s", "00")) == [None, "25", ""]


def test_date_policies(spark):
    rows = ["20240229", "20230229", "00000000", "16000101", "", "2024013", "17530101"]
    assert values(spark, rows, parse_date("s", "valid")) == [
        dt.date(2024, 2, 29), None, None, None, None, None, dt.date(1753, 1, 1)
    ]
    assert values(spark, rows, parse_date("s", "required"))[4] == dt.date(1900, 1, 1)
    assert values(spark, ["00000000"], parse_date("s", "required")) == [None]
    assert values(spark, ["", "00000000"], parse_date("s", "positive")) == [None, None]


def test_date_raise_mode_names_the_field(spark):
    df = spark.createDataFrame([("20230229",)], "s string")
    with pytest.raises(Exception, match="DateBilled"):
        df.select(parse_date("s", "positive", on_error="raise", field="DateBilled")).collect()


def test_classify_form(spark):
    assert values(spark, ["IP", "op", "", None], classify_form("s")) == ["UB04", "UB04", "HCFA", "HCFA"]


def test_reason_codes_keep_commas(spark):
    schema = ", ".join(f"c{i} string" for i in range(6))
    df = spark.createDataFrame(
        [("A1", "0000", "B2", "0000", "0000", "0000"), ("0012", "B2", "0000", "0000", "0000", "0000"), ("",) * 6],
        schema,
    )
    got = [r[0] for r in df.select(join_reason_codes([f"c{i}" for i in range(6)])).collect()]
    assert got == ["A1,B2", ",B2", ",,,,,"]


def test_amounts(spark):
    # made-up amount texts, malformed ones included on purpose
    rows = ["+00000123.45", "-00000123.45", "", "123.45-", "$1,204.50", "0000012O.00", ".5", "7."]
    got = values(spark, rows, to_amount("s"))
    assert got == [Decimal("123.4500"), Decimal("-123.4500"), Decimal("0.0000"), None, None, None,
                   Decimal("0.5000"), Decimal("7.0000")]
    assert values(spark, ["+.", "-", "1.2.3"], is_signed_decimal("s")) == [False, False, False]
    with pytest.raises(Exception, match="Charges"):
        spark.createDataFrame([("123.45-",)], "s string").select(to_amount("s", on_error="raise", field="Charges")).collect()


def test_integers(spark):
    assert values(spark, ["000042", "", "12a"], to_integer("s", "bigint")) == [42, 0, None]


def test_suffix_wraps(spark):
    assert values(spark, [7, 9999, 10000], format_suffix("s"), "s int") == ["0007", "9999", "0000"]


def test_text_key(spark):
    assert values(spark, ["c1  ", "C1", None], text_key("s")) == ["C1", "C1", None]
