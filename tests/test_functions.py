"""Tests for column expressions on hand-picked values."""

import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from tallyfit.functions import parsing, sql_text
from tallyfit.functions.csv_fields import split_raw_fields, unquote
from tallyfit.functions.dates import utc_date
from tallyfit.functions.tags import split_tags
from tallyfit.functions.vectors import fast_round
from tallyfit.sources.tables import create_small_dataframe
from tests.awkward_rows import INVALID_NUMBERS, VALID_NUMBERS, TITLES, csv_record
from tests.support import configured


def _apply(spark, function, values, data_type="string"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_decimal,
            {text: float(text) for text in VALID_NUMBERS},
            INVALID_NUMBERS,
        ),
        (
            parsing.parse_integer,
            {"+6": 6, "-007": -7},
            [" 8", "8\n", "1.0", "2147483648", "-"],
        ),
        (
            parsing.parse_boolean,
            {"TRUE": True, "false": False},
            ["t", "1", " true", "true\n"],
        ),
    ],
)
def test_parsing_is_strict_and_returns_null_for_invalid_input(
    spark, ansi, parse, readable, unreadable
):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = _apply(spark, parse, [*readable, *unreadable])
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_csv_fields_round_trip(spark):
    records = [TITLES, ["", ""], ["a", "b", ""], ['"' * 50_000]]
    fields = _apply(
        spark,
        lambda x: transform(split_raw_fields(x), unquote),
        map(csv_record, records),
    )
    assert fields == records


@pytest.mark.parametrize("separator", [";", "|", "]", "\\"])
def test_split_tags_trims_only_spaces_and_drops_empty_tags(spark, separator):
    tag_strings = [" a b ;;\tc; ;a b;".replace(";", separator), "", None]
    tags = _apply(spark, lambda x: split_tags(x, separator), tag_strings)
    assert tags == [["a b", "\tc", "a b"], [], None]


def test_converts_timestamps_to_utc_dates(spark):
    timestamps = [
        datetime(2024, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    assert _apply(spark, utc_date, timestamps, "timestamp") == [
        date(2024, 3, 10),
        date(1969, 12, 31),
    ]


def test_fast_round_matches_spark_round(spark):
    rng = random.Random(0)
    values = [rng.gauss(0, 10 ** rng.randrange(-8, 14)) for _ in range(2000)]
    values += [(n + 0.5) / 1e6 for n in range(-50, 50)] + [
        1e308,
        math.inf,
        math.nan,
        None,
    ]
    actual = _apply(spark, lambda x: fast_round(x, 6), values, "double")
    assert repr(actual) == repr(
        _apply(spark, lambda x: F.round(x, 6), values, "double")
    )


def test_sql_text_preserves_identifiers_and_literals(spark):
    name = "odd `name`.x"
    text = "it's \\n"
    number = -1 / 3e20
    expressions = [
        sql_text.quoted(name),
        sql_text.string(text),
        sql_text.double(number),
    ]
    assert spark.range(1).toDF(name).selectExpr(*expressions).first() == (
        0,
        text,
        number,
    )
