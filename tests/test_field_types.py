"""Tests for casting raw strings, checked against pure Python reference parsers. All data is synthetic."""

from __future__ import annotations

import itertools
import re
from datetime import date
from decimal import Decimal

import pytest

from ledgerdock.feeds import ACCOUNTS, BALANCES, POSTINGS, Feed
from ledgerdock.functions.accounting import at_rate, total_at_rate
from ledgerdock.functions.field_types import (
    AMOUNT,
    DATE,
    INT,
    NULL_TOKENS,
    RATE,
    Field,
    Text,
)
from ledgerdock.functions.sql import row_hash, string_literal
from ledgerdock.operators.conform import (
    get_invalid_rows,
    cast_and_validate,
    get_valid_rows,
)
from tests.support import to_multiset, frame


def plain_date(text):
    match = re.fullmatch(
        r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d{4})", text, re.ASCII
    ) or re.fullmatch(r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)", text, re.ASCII)
    if not match or not 1678 <= int(match["year"]) <= 2261:
        return None
    try:
        return date(**{part: int(digits) for part, digits in match.groupdict().items()})
    except ValueError:
        return None


def plain_integer(text):
    return (
        int(text)
        if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def plain_amount(text):
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?[0-9]{1,18}(\.[0-9]{1,2})?", text)
        else None
    )


def plain_rate(text):
    return (
        Decimal(text) if re.fullmatch(r"[+-]?[0-9]{1,8}(\.[0-9]{1,8})?", text) else None
    )


def plain_text(text):
    return (
        text[:3] if text not in ("", *NULL_TOKENS) and not text[3:].strip(" ") else None
    )


def generate_single_edit_variants(*texts):
    """Return the inputs, their variants at edit distance one, the empty string and the null tokens."""
    variants = {"", *NULL_TOKENS}
    for text, character, width in itertools.product(
        texts, ["", *"0129+-.,eT \t\n\u00a0٣Ж😀"], (0, 1)
    ):
        variants |= {
            text[:pos] + character + text[pos + width :] for pos in range(len(text) + 1)
        }
    return sorted(variants)


@pytest.mark.parametrize(
    ("kind", "plain", "examples"),
    [
        (
            DATE,
            plain_date,
            [
                "09.02.2024",
                "2024-02-29",
                "29.02.1900",
                "1678-01-01",
                "31.12.2261",
                "30.04.2023",
            ],
        ),
        (INT, plain_integer, ["7", "-0", "2147483647", "-2147483648", "0" * 40 + "7"]),
        (AMOUNT, plain_amount, ["5", "-0.5", "38318.17", "9" * 18 + ".99", "0" * 18]),
        (RATE, plain_rate, ["1", "0.00000001", "99999999.99999999"]),
        (Text(3), plain_text, ["036", "   ", "NAN", "ЖЖЖ  ", "NA"]),
    ],
    ids=["date", "integer", "amount", "rate", "text"],
)
def test_casting_and_formatting_match_reference_parser(
    spark, settings, kind, plain, examples
):
    settings({"spark.sql.codegen.wholeStage": "true"})
    texts = generate_single_edit_variants(*examples)
    raw_df = frame(spark, {"cell": "string"}, zip(texts)).repartition(2)
    typed_df = raw_df.selectExpr("cell", f"{Field('cell', kind).value} AS value")
    assert dict(typed_df.collect()) == {text: plain(text) for text in texts}

    formatted_df = typed_df.filter("value IS NOT NULL").selectExpr(
        "value", kind.spell("value")
    )
    assert all(plain(text) == value for value, text in formatted_df.collect())


def test_each_invalid_field_is_reported_with_its_error_code(spark):
    raw_df = frame(
        spark,
        ACCOUNTS.raw_columns,
        [
            (
                1,
                1,
                "09.01.2018",
                "2018-01-31",
                "007",
                "00425840700000583001",
                "A  ",
                "35",
                "036",
            ),
            (1, 2, "NULL", "31.02.2018", "2147483648", "1" * 21, "", "3,5", "036\t"),
        ],
    )
    reasons = (
        "data_actual_date:null_key,data_actual_end_date:bad_date,account_rk:int_range,account_number:too_long,"
        "char_type:null_required,currency_rk:bad_number,currency_code:too_long"
    )
    valid_row = (
        1,
        1,
        date(2018, 1, 9),
        date(2018, 1, 31),
        7,
        "00425840700000583001",
        "A",
        35,
        "036",
    )
    assert to_multiset(cast_and_validate(raw_df, ACCOUNTS)) == to_multiset(
        [(*valid_row, None), (1, 2, *[None] * 7, reasons)]
    )
    assert to_multiset(get_valid_rows(raw_df, ACCOUNTS)) == to_multiset([valid_row])
    assert to_multiset(
        get_invalid_rows(raw_df, ACCOUNTS).select("account_rk", "reasons")
    ) == to_multiset([("2147483648", reasons)])


def test_row_number_becomes_id_only_for_feeds_that_store_it(spark):
    postings_df = frame(
        spark, POSTINGS.raw_columns, [(1, 42, "2024-02-09", "1", "2", "NA", "5")]
    )
    assert get_valid_rows(postings_df, POSTINGS).first().id == 42
    assert (
        "id"
        not in get_valid_rows(frame(spark, BALANCES.raw_columns, []), BALANCES).columns
    )


def test_null_tokens_can_be_disabled_per_field(spark):
    country = Field("country", Text(2), null_tokens=())
    typed_df = frame(spark, {"country": "string"}, [("NA",), ("",)]).selectExpr(
        country.value
    )
    assert to_multiset(typed_df) == to_multiset([("NA",), (None,)])


@pytest.mark.parametrize("key", [("day", "absent"), ("number",)])
def test_date_partitioned_feed_key_must_use_declared_fields_and_include_a_date(key):
    with pytest.raises(ValueError, match="the key of limits"):
        Feed("limits", (Field("day", DATE), Field("number", INT)), key)


@pytest.mark.parametrize(
    ("convert", "amount_type"),
    [(at_rate, "decimal(20,2)"), (total_at_rate, "decimal(38,2)")],
)
def test_conversion_rounds_once_with_halves_away_from_zero(spark, convert, amount_type):
    cases = [
        ("0.01", "0.5", "0.01"),
        ("-0.01", "0.5", "-0.01"),
        ("0.01", "0.49999999", "0.00"),
        ("0.01", "-1.5", "-0.02"),
        ("999999999999999999.99", "99999999.99999999", "99999999999999989999000000.00"),
    ]
    schema = {
        "amount": amount_type,
        "rate": "decimal(16,8)",
        "expected": "decimal(38,2)",
    }
    df = frame(spark, schema, [[Decimal(number) for number in case] for case in cases])
    assert df.filter(f"NOT {convert('amount', 'rate')} <=> expected").collect() == []


def test_row_hash_distinguishes_null_positions(spark):
    df = frame(
        spark,
        {"a": "string", "b": "string"},
        [("x", None), (None, "x"), ("x", ""), ("", "x")],
    )
    assert df.selectExpr(row_hash(["a", "b"])).distinct().count() == 4


def test_string_literal_preserves_special_characters(spark):
    text = "it's a \\ 'path' with \\n, ${env:HOME}, %s and\nЖ"
    assert spark.range(1).selectExpr(string_literal(text)).first()[0] == text
