"""Hand-computed cases for the text, money and date rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (
    blank_count, full_name, gross_value,
    line_value, round_percent, starts_with_pattern, text_key, trimmed_length,
)
from salesmart.plans.reports import product_code


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_product_codes(spark):
    rows = [("Tea", "Green Hill", 7), ("Tea", "Green Hill", 10), ("Chai", "Exotic Liquids", 123)]
    got = one(spark, product_code("n", "s", "i"), rows, "n string, s string, i long")
    assert got == ["Te/Hi7a", "Te/Hi01", "Ch/Li321"]


def test_blank_count_ignores_trailing_blanks(spark):
    rows = [("a b",), ("a b ",), ("a  b",), (" a b",), (None,)]
    assert one(spark, blank_count("s"), rows, "s string") == [1, 1, 2, 2, None]


def test_trimmed_length_and_text_key(spark):
    rows = [("Ab  ",), ("  Ab",), ("Åse ",)]
    assert one(spark, trimmed_length("s"), rows, "s string") == [2, 4, 3]
    assert one(spark, text_key("s"), rows, "s string") == ["ab", "  ab", "åse"]


def test_line_value_rounds_once(spark):
    rows = [(Decimal("1.2345"), 3, Decimal("0.1234")), (Decimal("10.0000"), 1, None)]
    schema = "p decimal(19,4), q smallint, d decimal(19,4)"
    assert one(spark, line_value("p", "q", "d"), rows, schema) == [Decimal("3.2465"), None]
    assert one(spark, gross_value("p", "q"), rows, schema) == [Decimal("3.7035"),
                                                               Decimal("10.0000")]


def test_percent_rounds_half_away_from_zero(spark):
    rows = [(1, 3), (2, 3), (1, 8), (1, 16), (1, 1)]
    got = one(spark, round_percent("n", "t"), rows, "n long, t long")
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("6.25"),
                   Decimal("100.00")]


def test_full_name_with_missing_part(spark):
    rows = [("Ana", None), (None, "Kos"), ("Ana", "Kos")]
    got = one(spark, full_name("f", "l"), rows, "f string, l string")
    assert got == ["Ana ", " Kos", "Ana Kos"]


def test_prefix_pattern(spark):
    rows = [("Clothing",), ("components",), ("Bikes",), (None,)]
    got = one(spark, starts_with_pattern("c", "c"), rows, "c string")
    assert got == [True, True, False, None]
    assert one(spark, starts_with_pattern("c", None), rows, "c string") == [False] * 4
    assert one(spark, starts_with_pattern("c", "_o"), rows, "c string") == [
        False, True, False, None]


def test_a_backslash_in_a_pattern_stands_for_itself(spark):
    rows = [("C\\x%",), ("C\\y",), ("Cx",), ("C%",)]
    for pattern, found in [("c\\", [1, 1, 0, 0]), ("C\\x", [1, 0, 0, 0]), ("c\\%", [1, 1, 0, 0]), ("%x", [1, 0, 1, 0])]:
        assert one(spark, starts_with_pattern("c", pattern), rows, "c string") == list(map(bool, found))


def test_digit_class_needs_a_digit(spark):
    rows = [("Road Tire 7",), ("Road Tire X",), ("Tire 7",)]
    expr = F.col("n").rlike("[0-9]") & (blank_count("n") == 2)
    assert one(spark, expr, rows, "n string") == [True, False, False]
