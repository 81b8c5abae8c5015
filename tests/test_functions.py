"""Tests for column expressions, using hand-picked values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Window
from pyspark.sql import functions as F

from flintmill.functions import dates, numbers, text, vectors
from flintmill.functions.columns import array_value_counts
from flintmill.functions.json_text import json_value, parse_json_object
from flintmill.functions.randomness import poisson


def assert_maps(spark, column_fn, expected, value_type="string"):
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    results = input_df.select(column_fn(F.col("value").cast(value_type))).collect()
    assert dict(zip(expected, (row[0] for row in results))) == expected


def test_integer_parsing_is_strict(spark):
    invalid_cases = dict.fromkeys(
        ["+1", "1.0", " 1", "1\n", "", "NA", "1234567890", None]
    )
    assert_maps(
        spark,
        numbers.whole_number,
        {"-007": -7, "999999999": 999_999_999, **invalid_cases},
    )


def test_parse_money_accepts_only_valid_amounts(spark):
    valid_cases = {
        " $52,300.50 ": Decimal("52300.5"),
        "-$1": Decimal(-1),
        "0.0001": Decimal("0.0001"),
    }
    assert_maps(
        spark,
        numbers.parse_money,
        {**valid_cases, **dict.fromkeys(["40k", "$", ".5", "1.23456"])},
    )


def test_cents_rounds_decimal_representation_half_up(spark):
    expected = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), float("inf"): None}
    assert_maps(spark, numbers.cents, expected, "double")


def test_floor_division_is_exact_at_any_magnitude(spark):
    values = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]
    assert_maps(
        spark,
        lambda n: numbers.floor_divide(n, 1000),
        {n: n // 1000 for n in values},
        "long",
    )


def test_ntile_bucket_matches_ntile_window_function(spark):
    df = spark.range(1, 15).select(
        "id", F.explode(F.sequence(F.lit(1), "id")).alias("position")
    )
    window_ntile = F.ntile(4).over(Window.partitionBy("id").orderBy("position"))
    assert all(
        a == b
        for a, b in df.select(
            numbers.ntile_bucket("position", "id", 4), window_ntile
        ).collect()
    )


def test_padded_and_unpadded_dates_parse_to_same_day(spark):
    date_strings = ["04/05/2020", "4/5/2020", "04/5/2020", "4/05/2020", "APRIL 5, 2020"]
    expected = dict.fromkeys(date_strings, datetime(2020, 4, 5))
    expected |= dict.fromkeys(
        ["004/5/2020", "4/31/2020", "Apr 5, 2020", "4/5/2020 7:00"]
    )
    assert_maps(
        spark,
        lambda value: dates.parse_mixed_dates(value, ["M/d/yyyy", "MMMM d, yyyy"]),
        expected,
    )


def test_rejects_unsupported_date_pattern_fields(spark):
    with pytest.raises(ValueError, match="unsupported"):
        dates.parse_mixed_dates("day", ["yyyy-ww"])


def test_two_digit_years_switch_century_at_pivot(spark):
    expected = {
        "19": date(2019, 2, 1),
        "20": date(1920, 2, 1),
        " 0100": date(100, 2, 1),
        "x": None,
    }
    assert_maps(
        spark, lambda year: dates.assemble_date(F.lit("1"), F.lit("02"), year), expected
    )


def test_substrings_overlap_and_count_code_points(spark):
    expected = {"a😀\nb": ["a😀", "😀\n", "\nb"], "a": [], "": []}
    assert_maps(spark, lambda value: text.substrings(value, 2), expected)


def test_array_values_are_counted_per_row(spark):
    expected = {"b a b  b": [("a", 1), ("b", 3)], "a": [("a", 1)], "": []}
    assert_maps(
        spark,
        lambda value: array_value_counts(text.tokens(value), "word", "n"),
        expected,
    )


def test_short_texts_have_no_ngrams(spark):
    expected = {"a b  c d": [("a", "b", "c"), ("b", "c", "d")], "a": [], None: []}
    assert_maps(spark, lambda value: text.ngrams(text.tokens(value), "xyz"), expected)


def test_text_categorizer_is_consistent_across_dataframe_api_and_sql(spark):
    categorizer = text.TextCategorizer(
        {"it's quoted": r"'\w", "digit": r"\d"}, default="other"
    )
    categorizer.register(spark, "kind of text")
    expected = {"'A1": "it's quoted", "1": "digit", "d": "other", None: "other"}
    assert_maps(spark, categorizer, expected)
    assert_maps(spark, lambda _: F.expr("`kind of text`(value)"), expected)


def test_parses_only_well_formed_json_objects(spark):
    invalid_inputs = [
        '{"a":"x"} y',
        '{"a":"x"}]',
        '{"a":"x"},1]',
        "{'a':'x'}",
        '{"a":"x"',
        '{"a":1}',
        "",
    ]
    duplicate_keys = {'{"a":"y","a":"x"}': "x", '{"a":"x","b":{"c":1,"c":2}}': "x"}
    expected = {
        ' {"a":"x"} ': "x",
        **duplicate_keys,
        **dict.fromkeys([*invalid_inputs, '[{"a":"x"}]']),
    }
    assert_maps(
        spark,
        lambda line: json_value(parse_json_object(line, "a variant")["a"]),
        expected,
    )


def test_polynomial_terms_match_spark_expansion_order(spark):
    coordinates = [F.lit(2.0), F.lit(3.0), F.lit(5.0)]
    point_df = spark.range(1).select(
        array_to_vector(F.array(*coordinates)).alias("point")
    )
    expanded_df = PolynomialExpansion(
        degree=3, inputCol="point", outputCol="terms"
    ).transform(point_df)
    actual, expected = expanded_df.select(
        vectors.polynomial_terms(coordinates, 3), vector_to_array("terms")
    ).first()
    assert actual == expected


def test_poisson_sample_mean_and_variance_match_rate(spark):
    sample = poisson(3.0, 1, "test", "id")
    mean_and_variance = (
        spark.range(50_000).agg(F.avg(sample), F.variance(sample)).first()
    )
    assert mean_and_variance == pytest.approx((3, 3), abs=0.1)
