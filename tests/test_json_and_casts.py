"""Tests for JSON parsing, casts and date helpers. Payloads are synthetic, and many are deliberately malformed."""

import json
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ledgerhouse.functions.casts import trim_whitespace, try_date, try_double, try_money
from ledgerhouse.functions.dates import month_end, month_start, parse_date
from ledgerhouse.functions.json_fields import (
    is_number,
    is_string,
    scalar_text,
    with_json_fields,
)
from ledgerhouse.session import create_literal_df


class RawJsonNumber(str):
    """The original text of a JSON number."""


def read_key_a(payload):
    """Parse the payload strictly and return (is_object, text, is_string, is_number); the last three describe key `a`."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
            object_pairs_hook=lambda pairs: dict(reversed(pairs)),
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, False, False
    value = parsed.get("a")
    text = (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )
    return True, text, type(value) is str, type(value) is RawJsonNumber


def random_json(rng, depth=0):
    json_type = (
        "object"
        if depth == 0
        else rng.choice(["scalar"] * (2 * depth) + ["object", "array"])
    )
    if json_type == "scalar":
        text = "".join(rng.choices('a1:,{}[]"\\= \té$', k=rng.randrange(5)))
        strings = [json.dumps(text), json.dumps(text, ensure_ascii=False)]
        return rng.choice([*strings, "1.50", "-0", "2E+3", "true", "null"])
    values = [random_json(rng, depth + 1) for _ in range(rng.randrange(4))]
    if json_type == "array":
        return f"[{', '.join(values)}]"
    keys = ['"a"', '"a"', '"A"', '"\\u0061"', '"end"', '"b\\":1"']
    return (
        "{"
        + ",".join(
            rng.choice(keys) + rng.choice([":", " :\n"]) + value for value in values
        )
        + "}"
    )


def corrupt_payload(rng, payload):
    position = rng.randrange(len(payload) + 1)
    noise = rng.choice([*"\"\\:,{}[]0'x \t\f", "NaN", ',{"end":""}]', "/**/", ""])
    return payload[:position] + noise + payload[position + rng.randrange(2) :]


def test_json_fields_match_strict_parser(spark):
    rng = random.Random(1)
    valid_payloads = [random_json(rng) for _ in range(4000)]
    payloads = {
        *valid_payloads,
        *(corrupt_payload(rng, payload) for payload in valid_payloads * 4),
        "",
        "null",
        "[{}]",
        '"a"',
        "{}{}",
    }
    value = col("fields")["a"]
    result_df = with_json_fields(
        create_literal_df(spark, [(p,) for p in payloads], "json_payload string")
    ).select(
        "json_payload",
        col("fields").isNotNull(),
        scalar_text(value),
        is_string(value).eqNullSafe(True),
        is_number(value).eqNullSafe(True),
    )
    assert [row for row in result_df.collect() if row[1:] != read_key_a(row[0])] == []


def test_large_payloads_are_fully_parsed(spark):
    payload = json.dumps(
        {"memo": 'x"\\' * 200_000, "list": ["y"] * 100_000, "a": "last"}
    )
    parsed_df = with_json_fields(
        create_literal_df(spark, [(payload,)], "json_payload string")
    )
    assert parsed_df.select(scalar_text(col("fields")["a"])).first()[0] == "last"


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (
            try_money,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                " 3325e-3 ": Decimal("3.33"),
                "1234567890123456.785": Decimal("1234567890123456.79"),
                "0.00499999999999999999999": Decimal(0),
                "1e-999999999": Decimal(0),
                "0e50": Decimal(0),
            },
            [
                "",
                "n/a",
                "1,5",
                "NaN",
                "1d",
                "1\n",
                "١",
                "9999999999999999.995",
                "1e999999999999",
            ],
        ),
        (
            try_double,
            {"1.005": 1.005, " -2E2 ": -200.0},
            ["NaN", "Infinity", "1f", "0x10", "true"],
        ),
        (
            try_date,
            {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)},
            [
                "2023-02-29",
                "2024",
                "2024-1-5",
                " 2024-01-05",
                "2024-01-05\n",
                "2024-01-05T10:00",
                "0000-01-01",
            ],
        ),
        (
            trim_whitespace,
            {" \t a  b\r\n": "a  b", "\xa0a\xa0": "\xa0a\xa0", " a": "a", "  ": ""},
            [],
        ),
    ],
)
def test_casts_convert_valid_input_and_return_null_otherwise(
    spark, convert, accepted, refused
):
    expected = accepted | dict.fromkeys([*refused, None])
    input_df = create_literal_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", convert(col("text"))).collect()) == expected


@pytest.mark.parametrize(
    "value", [None, "", "20240105", "2024-1-5", "2024-02-30", 20240105]
)
def test_malformed_business_dates_are_rejected(value):
    with pytest.raises(ValueError):
        parse_date(value)


def test_month_arithmetic_handles_year_boundaries():
    assert month_start(date(2025, 1, 6), -1) == date(2024, 12, 1)
    assert month_end(date(2024, 2, 10)) == date(2024, 2, 29)
    assert month_end(date(2024, 12, 1)) == date(2024, 12, 31)
