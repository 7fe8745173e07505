"""Tests for capitalization, text templates, rounding and strict parsing."""

import random
from datetime import datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    ShortType,
    TimestampNTZType,
)

from matinee.functions import numbers, parsing, text


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def capitalize(word: str) -> str:
    return word[:1].upper() + word[1:].lower()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(3)
    alphabets = ["aZ7  ", "aZ7 -'_(\t", "aZ7 -'\nßǆİΣΟéЖ霧ⓐⅧ²٣ ́𐐨"]
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(12)))
        for _ in range(900)
    ]


def test_capitalization_variants(spark):
    values = ["HALF-PALE ZORV'S 4TH", " two  spaces ", "", None]
    common_expected = [" Two  Spaces ", "", None]
    assert apply(spark, text.capitalize_words, values) == [
        "Half-Pale Zorv'S 4th",
        *common_expected,
    ]
    assert apply(spark, text.capitalize_pieces, values) == [
        "Half-pale Zorv's 4th",
        *common_expected,
    ]
    assert apply(spark, text.capitalize, values) == [
        "Half-pale zorv's 4th",
        *values[1:],
    ]


def test_capitalize_words_matches_runs_of_letters_and_decimal_digits(spark, texts):
    def expected(value: str) -> str:
        runs = groupby(value, key=lambda char: char.isalpha() or char.isdecimal())
        return "".join(
            (capitalize if is_word else str)("".join(run)) for is_word, run in runs
        )

    assert apply(spark, text.capitalize_words, texts) == [
        expected(value) for value in texts
    ]


def test_capitalize_pieces_splits_on_single_spaces(spark, texts):
    expected = [" ".join(map(capitalize, value.split(" "))) for value in texts]
    assert apply(spark, text.capitalize_pieces, texts) == expected


def test_fill_template_renders_null_as_empty_and_does_not_expand_values(spark):
    sentence = text.fill_template("{value}% at {brand}!", brand=lit("{value}"))
    assert apply(spark, lambda _: sentence, [-4, None], "bigint") == [
        "-4% at {value}!",
        "% at {value}!",
    ]


def test_half_even_and_half_up_rounding(spark):
    values = [0.5, 12.5, 13.5, 12.499999999999998]
    assert apply(spark, numbers.round_half_even, values, "double") == [0, 12, 14, 12]
    assert apply(spark, numbers.round_half_up, values, "double") == [1, 13, 14, 12]


def test_rounded_percentage_avoids_floating_point_error(spark):
    def percentage(total):
        return numbers.rounded_percentage(lit(29), total)

    assert 100 * (29 / 200) < 14.5
    assert apply(spark, percentage, [200, 29, 2**62, 0], "bigint") == [15, 100, 0, None]


@pytest.mark.parametrize(
    "data_type, accepted, refused",
    [
        (
            LongType(),
            {"-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)},
            ["", "+1", " 1", "1\n", "1.0", "1e3", "٣", str(2**63)],
        ),
        (ShortType(), {"32767": 32767}, ["32768"]),
        (
            DecimalType(4, 2),
            {
                "1": Decimal("1.00"),
                "-1.005": Decimal("-1.01"),
                "99.994" + "9" * 50: Decimal("99.99"),
            },
            ["99.995", "100", ".5", "5.", "1,5", "1e1", "NaN", "9" * 50],
        ),
        (
            TimestampNTZType(),
            {"2024-09-29 02:30:00.5": datetime(2024, 9, 29, 2, 30, 0, 500_000)},
            [
                "2023-02-29 00:00:00",
                "2024-01-01 24:00:00",
                "2024-01-01 23:59:60",
                "0000-01-01 00:00:00",
                "2024-01-01",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00.1234567",
            ],
        ),
        (BooleanType(), {"true": True, "false": False}, ["yes", "1", "truefalse"]),
        (BinaryType(), {"aGk=": b"hi"}, ["!"]),
    ],
    ids=lambda value: value.simpleString() if isinstance(value, DataType) else "",
)
def test_parse_as_accepts_only_strict_formats(spark, data_type, accepted, refused):
    parsed = apply(
        spark, lambda value: parsing.parse_as(value, data_type), [*accepted, *refused]
    )
    assert parsed == [*accepted.values(), *[None] * len(refused)]
