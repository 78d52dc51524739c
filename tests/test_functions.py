"""Tests for column expressions: parsing dirty text, cleaning column names, stable row IDs and exact arithmetic."""

from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from wardflow.functions import arithmetic, clock, keys, names, parsing

PARSING_CASES = {
    parsing.amount: {
        "$12,345.67": 12345.67,
        "(45.00)": 45,
        "-$9.10": -9.1,
        "1e5": 15,
        "1-2": None,
        "N/A": None,
    },
    parsing.strict_amount: {
        "$1,200": 1200,
        " -$9.10 ": -9.1,
        "1e5": 1e5,
        "(45.00)": None,
        "NaN": None,
        "5d": None,
    },
    parsing.whole_number: {
        " +042 ": 42,
        "-2147483648": -(2**31),
        "2147483648": None,
        "42.0": None,
        "\t7": None,
    },
    parsing.stay_days: {
        " 120 + ": 120,
        "120+": None,
        " 7 ": 7,
        "-3": -3,
        "500": 500,
        "3.5": None,
    },
    parsing.gender_word: {
        "m": "Male",
        " F ": "Female",
        " male": " male",
        "U": "U",
        None: None,
    },
    parsing.gender_code: {
        " MALE ": "M",
        "f": "F",
        "Female": "F",
        "Unknown": "U",
        None: "U",
    },
}


@pytest.mark.parametrize("read", PARSING_CASES, ids=lambda parser: parser.__name__)
def test_parsers_handle_dirty_text_without_raising(spark, read):
    df = make_df(spark, "text string", [(text,) for text in PARSING_CASES[read]]).toDF(
        "odd `name"
    )
    assert dict(df.select("*", read("odd `name")).collect()) == PARSING_CASES[read]


@pytest.mark.parametrize(
    ("rule", "strict", "expected"),
    [
        (names.strict_name, True, ["zip_code_3_digits", "a_b", "total_charges"]),
        (names.lenient_name, False, ["Zip_Code_-_3_digits", "A_B", "Total_Charges_$"]),
    ],
)
def test_header_cleaning_is_consistent_for_values_and_column_names(
    spark, rule, strict, expected
):
    headers = ["Zip Code - 3 digits", " A _\tB", "Total Charges ($)"]
    assert (
        spark.range(1).select(F.transform(F.lit(headers), rule)).first()[0] == expected
    )
    assert (
        names.clean_column_names(
            spark.sql("SELECT 1, 2, 3").toDF(*headers), strict
        ).columns
        == expected
    )


def test_clean_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        names.clean_column_names(spark.sql("SELECT 1 AS `A B`, 2 AS `a,b`"))


def test_stable_ids_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a,b", "c"),
        ("a", "b,c"),
        (None, None),
        ("null", None),
    ]
    ids_df = make_df(spark, "x string, y string", pairs * 2).select(
        keys.stable_id(["x", "y"])
    )
    assert ids_df.distinct().count() == len(pairs)


def test_exact_halves_round_away_from_zero(spark):
    cases = [
        (total, count)
        for total in (-2675, -1005, -1, 0, 1, 1005, 2675, 10**17 + 5)
        for count in (3, 8, 200, 1000)
    ]
    df = make_df(spark, "part bigint, count bigint", [*cases, (1, 0)])
    actual = [
        row[0]
        for row in df.select(arithmetic.divide_and_round("part", "count")).collect()
    ]
    expected = [
        float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in cases
    ]
    assert actual == [
        *(pytest.approx(quotient, rel=1e-15) for quotient in expected),
        None,
    ]


def test_total_preserves_cent_precision_with_large_amounts(spark):
    df = make_df(spark, "amount double", [(1e16,), (0.01,), (None,), (-1e16,), (0.02,)])
    assert df.agg(arithmetic.total("amount")).first()[0] == 0.03


def test_stored_timestamps_are_utc_regardless_of_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    df = spark.range(1).select(clock.timestamp_ntz_literal(dst_gap_ts).alias("time"))
    timestamp, epoch_seconds = df.select(
        "time", F.unix_seconds(clock.to_zoned_timestamp("time"))
    ).first()
    assert (timestamp, epoch_seconds) == (
        dst_gap_ts,
        dst_gap_ts.replace(tzinfo=UTC).timestamp(),
    )
