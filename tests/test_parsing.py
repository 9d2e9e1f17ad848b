from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests import brute_force, builders
from tests.comparing import rows
from tillroll.functions.money import rounded_ratio
from tillroll.operators.cleaning import conform_to_schema
from tillroll.schema import HEADER, LINE_TYPES, RAW_COLUMNS, to_ddl

EDGE_CASE_STRINGS = [
    *[
        "6",
        "+6",
        "-6",
        " 6 ",
        "\t6",
        "6\n",
        "006",
        "six",
        "2.5",
        "6.",
        ".5",
        "-.5",
        ".",
        "-",
        "",
        "1,5",
        "٣",
    ],
    *[
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775807.9",
        "9223372036854775808",
        "11.7",
        "-11.7",
    ],
    *[
        "11.99999999999999999999999",
        "9007199254740993.0",
        "1e2",
        "1.17E1",
        "1e19",
        "1e-99999999",
        "0e999",
        "1e400",
    ],
    *[
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "0.00005",
        "0.00004999",
        "9999999999.9999",
        "10000000000",
        "-1.00005",
    ],
    *[
        "2024-02-29 23:59:59",
        "2023-02-29 10:00:00",
        "2024-03-10 02:30:00",
        "2024-1-05 10:00:00",
        "2024-01-05",
    ],
    *[
        "2024-01-05T10:00:00",
        " 2024-01-05 10:00:00",
        "2024-01-05 10:00:00\n",
        "2024-01-05 10:00:00.5",
    ],
    *[
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "0000-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "05/01/2024 10:00",
    ],
]


def assert_parsing_matches_reference(spark, texts):
    raw_df = spark.createDataFrame(
        pa.table({name: pa.array(texts, pa.string()) for name in RAW_COLUMNS})
    )
    assert rows(conform_to_schema(raw_df)) == [
        brute_force.parse_fields([text] * 8) for text in texts
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_case_strings_are_parsed_or_null(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert_parsing_matches_reference(spark, [*EDGE_CASE_STRINGS, None])


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("0123456789.+-e ", max_size=7), min_size=150, max_size=200))
def test_fuzzed_number_parsing_matches_reference(spark, texts):
    assert_parsing_matches_reference(spark, texts)


def test_mutated_timestamp_parsing_matches_reference(spark):
    timestamp = "2024-01-15 10:20:30"
    replacements = "0 -:.+TZ\t"

    def get_mutations(text, start):
        return [
            (text[:index] + char + text[index + 1 :], index)
            for index in range(start, 19)
            for char in replacements
        ]

    assert_parsing_matches_reference(
        spark,
        [
            text
            for mutated, index in get_mutations(timestamp, 0)
            for text, _ in get_mutations(mutated, index)
        ],
    )


def test_float_price_is_rounded_from_shortest_repr(spark):
    prices = [
        float(f"{integer_part}.{fraction_digits:04d}5")
        for integer_part in (0, 1, 17, 123456789)
        for fraction_digits in range(0, 10000, 37)
    ]
    lines = builders.make_typed_df(
        spark, [builders.make_line(unit_price=price) for price in prices]
    )
    expected = [
        (Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP),)
        for price in prices
    ]
    assert rows(lines.select("unit_price")) == expected


def test_float_customer_id_is_truncated(spark):
    expected_ids = {
        11.7: 11,
        -11.7: -11,
        2.0**53: 2**53,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e19: None,
        float("nan"): None,
    }
    lines = builders.make_typed_df(
        spark, [builders.make_line(customer_id=value) for value in expected_ids]
    )
    assert rows(lines.select("customer_id")) == [
        (value,) for value in expected_ids.values()
    ]


def test_conform_to_schema_renames_and_accepts_typed_columns(spark):
    values = (
        "1",
        85123,
        "MUG",
        6,
        datetime(2024, 3, 10, 2, 30),
        Decimal("2.55"),
        11,
        "Norvalia",
    )
    dtypes = [
        "string",
        "int",
        "string",
        "bigint",
        "timestamp_ntz",
        "decimal(5,2)",
        "int",
        "string",
    ]
    source_df = spark.createDataFrame([values], to_ddl(dict(zip(HEADER, dtypes))))
    lines = conform_to_schema(source_df, dict(zip(HEADER, RAW_COLUMNS)))
    assert lines.dtypes == list(LINE_TYPES.items())
    assert rows(lines) == [("1", "85123", *values[2:])]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_avoids_double_rounding(spark, places):
    cases = [
        ("100.00", "20001"),
        ("1", "8"),
        ("-1", "8"),
        ("0.05", "1"),
        ("2", "3"),
        ("1e25", "0.07"),
        ("0", "5"),
    ]
    pairs = spark.createDataFrame(
        [tuple(map(Decimal, case)) for case in cases],
        "a decimal(32,2), b decimal(32,2)",
    )
    actual = rows(
        pairs.select(
            rounded_ratio(pairs.a, pairs.b, places),
            rounded_ratio(pairs.a, lit(0), places),
        )
    )
    for (a, b), (ratio, divided_by_zero) in zip(cases, actual):
        exact = Fraction(a) / Fraction(b) * 10**places
        assert Fraction(ratio) * 10**places == int(abs(exact) + Fraction(1, 2)) * (
            -1 if exact < 0 else 1
        )
        assert divided_by_zero is None
