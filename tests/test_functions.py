import itertools

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from fitloom.functions.csv_fields import field_value, split_fields
from fitloom.functions.encoding import (
    binary_code,
    contains_flag,
    equals_flag,
    predicted_label,
)
from fitloom.functions.numbers import is_number, to_number
from fitloom.functions.splits import fold_number, split_name
from fitloom.functions.text import tokenize
from fitloom.functions.vectors import array_literal, squared_distance
from fitloom.runtime import create_local_df
from tests import brute_force
from tests.awkward_tables import INVALID_NUMBERS, EDGE_CASE_TEXTS, WORDS


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_to_number_parses_unusual_formats(spark):
    numbers = {
        " 12 ": 12,
        "+12": 12,
        "012": 12,
        "1e3": 1000,
        "1d": 1,
        "2F": 2,
        ".5": 0.5,
        "5.": 5,
        "\x017\n": 7,
    }
    assert evaluate(spark, to_number("x"), numbers) == list(numbers.values())


def test_invalid_numeric_strings_are_rejected(spark):
    texts = [*INVALID_NUMBERS, ".", "e3", "1e", "--1", "1 2", "1dd", "inf", "9" * 400]
    assert evaluate(spark, is_number("x"), texts) == [False] * len(texts)
    assert evaluate(spark, to_number("x"), texts) == [None] * len(texts)


def test_to_number_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("09.e+-dx \x7f", repeat=length)
    ]
    assert evaluate(spark, to_number("x"), texts) == [
        brute_force.number(text) for text in texts
    ]


def test_contains_flag_matches_substring(spark):
    flags = {
        "1": 1,
        "10": 1,
        "-1": 1,
        " 1": 1,
        "0": 0,
        "2": 0,
        "": 0,
        "１": 0,
        None: None,
    }
    assert evaluate(spark, contains_flag("x", "1"), flags) == list(flags.values())


def test_equals_flag_requires_exact_match(spark):
    flags = {"1": 1, "10": 0, "-1": 0, " 1": 0, "": 0, None: None}
    assert evaluate(spark, equals_flag("x", "1"), flags) == list(flags.values())


def test_binary_code_requires_exact_match(spark):
    codes = {"two": 1, "four": 2, "Two": 2, "two ": 2, "?": 2, "": 2, None: None}
    assert evaluate(spark, binary_code("x", "two"), codes) == list(codes.values())


def test_predicted_label_is_zero_at_threshold(spark):
    assert evaluate(spark, predicted_label("x"), [0.0, 0.5, 0.5000001], "double") == [
        0,
        0,
        1,
    ]


def test_tokenize_matches_mllib_tokenizer(spark):
    texts = [
        (text,)
        for text in [*EDGE_CASE_TEXTS, " ".join(WORDS), "a\x85"]
        if text is not None
    ]
    tokenized_df = Tokenizer(inputCol="x", outputCol="expected").transform(
        create_local_df(spark, texts, "x string")
    )
    for text, expected, actual in tokenized_df.withColumn(
        "actual", tokenize("x")
    ).collect():
        assert actual == expected == brute_force.tokens(text)


def test_tokenize_propagates_null(spark):
    assert evaluate(spark, tokenize("x"), [None]) == [None]


def test_split_and_fold_are_derived_from_key_hash(spark):
    keys = [0, -1, 2**63 - 1, -(2**63), *range(1, 200)]
    expected = [
        ("train" if h < 70 else "test", h % 2)
        for h in map(brute_force.percentile, keys)
    ]
    assert (
        evaluate(
            spark, F.struct(split_name("x", 70), fold_number("x", 2)), keys, "bigint"
        )
        == expected
    )
    # Folds use the full key hash, so they stay balanced even when the number of folds does not divide 100.
    expected = [
        (brute_force.hash_key(key) % 3, brute_force.hash_key(f"5:{key}") % 7)
        for key in keys
    ]
    assert (
        evaluate(
            spark,
            F.struct(fold_number("x", 3), fold_number("x", 7, seed=5)),
            keys,
            "bigint",
        )
        == expected
    )


def test_split_fields_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    fields_df = create_local_df(
        spark, [(line,) for line in lines], "x string"
    ).withColumn("f", split_fields("x"))
    values = F.slice(
        F.array(*[field_value(f"get(f, {i})") for i in range(7)]), 1, F.array_size("f")
    )
    assert dict(fields_df.select("x", values).collect()) == {
        line: brute_force.parse_csv_line(line) for line in lines
    }


def test_long_quoted_lines_do_not_cause_regex_stack_overflow(spark):
    lines = ['"' + '\\"a' * 200_000 + '"', '"a",' * 100_000, '"' + "a\\\\" * 200_000]
    assert evaluate(spark, F.array_size(split_fields("x")), lines) == [1, 100_001, None]


@pytest.mark.parametrize("width", [3, 40])
def test_squared_distance_of_low_and_high_dimensional_vectors(spark, width):
    vector = [float(i) for i in range(width)]
    expected = sum((a - b) ** 2 for a, b in zip(vector, reversed(vector)))
    assert evaluate(
        spark, squared_distance("x", "reverse(x)", width), [vector], "array<double>"
    ) == [expected]


def test_array_literal_is_exact(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, float("inf"), None]
    assert evaluate(spark, array_literal(values), [""]) == [values]
