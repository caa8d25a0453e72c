"""Tests that compare column expressions with expected results from plain Python."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.inputs import make_vector
from tillroll.functions import json
from tillroll.functions.numbers import exact_sum, rounded_percent
from tillroll.functions.text import lower_and_strip, normalize_words
from tillroll.functions.vectors import invalid_vector_reason


def evaluate(spark, data_type, values, expression):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_percentages_round_exactly_half_away_from_zero(spark):
    randint = random.Random(1).randint
    pairs = [
        (Decimal(randint(-999, 999)) / 100, Decimal(randint(-40, 40) * 8))
        for _ in range(2000)
    ]
    pairs += [
        (Decimal("49999999.99"), Decimal(10**12)),
        (Decimal(10**15), Decimal(3 * 10**15)),
    ]

    def compute_expected(numerator, denominator):
        if denominator == 0:
            return None
        basis_points = Fraction(numerator) / Fraction(denominator) * 10_000
        return (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )

    data_type = "struct<part: decimal(34,9), whole: decimal(34,9)>"
    actual = evaluate(
        spark, data_type, pairs, rounded_percent("value.part", "value.whole")
    )
    assert actual == [compute_expected(*pair) for pair in pairs]


def test_exact_sum_nets_refund_to_zero(spark):
    assert evaluate(spark, "double", [0.1, 0.2, None, -0.3], exact_sum("value")) == [0]


def test_exact_sum_matches_decimal_arithmetic(spark):
    rng = random.Random(2)
    literals = [f"{rng.uniform(-999, 999):.{rng.randint(0, 9)}f}" for _ in range(5000)]
    literals += ["5410000000000.07", "-0.000000001"]
    amounts = [*map(float, literals), None, math.nan, -math.inf]
    assert evaluate(spark, "double", amounts, exact_sum("value")) == [
        sum(map(Decimal, literals))
    ]
    assert evaluate(spark, "double", [None], exact_sum("value")) == [None]


def test_lower_and_strip_trims_unicode_whitespace(spark):
    texts = ["  Crème\t\n", "　A B ", " ", ""]
    assert evaluate(spark, "string", texts, lower_and_strip("value")) == [
        "crème",
        "a b",
        "",
        "",
    ]


def test_normalize_words_removes_composed_and_decomposed_accents(spark):
    texts = ["Crème-Brûlée!", "Crème  2", "???", None]
    assert evaluate(spark, "string", texts, normalize_words("value")) == [
        "creme brulee",
        "creme 2",
        "",
        None,
    ]


def test_is_single_object_requires_one_complete_json_object(spark):
    valid = [
        "{}",
        ' \n{"a": [1, {"b": "]"}]} ',
        '{"_end": "marker"}',
        '{"a": 1, "a": 2}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        '"{}"',
        "[{}]",
        "<html>",
        '{"a": [{}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += ["{} x", "{}{}", "{},{}", "{}]", "{},{}]", '{"a": 1,}', '{"a": "cut']
    actual = evaluate(spark, "string", valid + invalid, json.is_single_object("value"))
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_variant_to_int_accepts_whole_numbers_and_digit_strings(spark):
    cases = {
        "4": 4,
        '"04"': 4,
        "3.0": 3,
        "2e0": 2,
        "2.5": None,
        '"3.0"': None,
        '" 1"': None,
    }
    cases |= dict.fromkeys(
        ['""', "true", "null", "[1]", '"1\\n"', "99999999999", '"-1"']
    )
    actual = evaluate(
        spark, "string", cases, json.variant_to_int(F.parse_json("value"))
    )
    assert actual == list(cases.values())


def test_invalid_vector_reason_identifies_each_failure(spark):
    cases = [
        (make_vector(0.0, -2.0), None),
        (None, "no_vector"),
        ([1.0], "wrong_size"),
        (make_vector(1.0, math.nan), "not_finite"),
        (make_vector(1.0, math.inf), "not_finite"),
        (make_vector(1.0, -math.inf), "not_finite"),
        (make_vector(1.0, None), "null_value"),
        (make_vector(-0.0), "all_zero"),
    ]
    actual = evaluate(
        spark,
        "array<float>",
        [vector for vector, _ in cases],
        invalid_vector_reason("value"),
    )
    assert actual == [reason for _, reason in cases]
