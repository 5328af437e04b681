"""Cell rules on hand-made cells, odd ones included."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchgate.functions import (
    email_is_valid,
    fold_ascii_case,
    over_length,
    parse_int_cell,
    parse_price_cell,
    price_to_decimal,
    store_text,
)

INTS = {
    "1234": 1234, "+2": 2, "02": 2, "-0": 0, "-2147483648": -2147483648, "2147483647": 2147483647,
    "0000000000000000000012": 12, " 3": None, "3 ": None, "1.5": None, "1234.0": None, "2147483648": None,
    "#1234": None, "n/a": None, "": None, "+-1": None, "1e2": None, "٣": None, "two": None, None: None,
    "12\n": None, "12\r\n": None, "\t7": None, "7\u00a0": None,
}

PRICES = {
    "1.005": 1.005, "12.345": 12.345, "0": 0.0, "-3": -3.0, ".5": 0.5, "1.": 1.0, "1e10": 1e10, "1E-2": 0.01,
    "NaN": float("nan"), "Inf": float("inf"), "-Inf": float("-inf"), "Infinity": float("inf"),
    "+Infinity": float("inf"), "-Infinity": float("-inf"), "inf": None, "nan": None, "+Inf": None,
    "12,50": None, "$4.99": None, "N/A": None, "abc": None, " 1.5": None, "1.5 ": None, "1d": None,
    "0x1p3": None, "": None, ".": None, "1e": None, None: None, "12.5\n": None, "NaN\n": None, "1.5\t": None,
}


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {typ}")
    return [r[0] for r in df.select(expr(F.col("c"))).collect()]


def test_int_cells(spark):
    got = _one(spark, list(INTS), parse_int_cell)
    assert got == list(INTS.values())


def test_price_cells(spark):
    got = _one(spark, list(PRICES), parse_price_cell)
    for cell, g, want in zip(PRICES, got, PRICES.values()):
        if want is None or g is None:
            assert g is want, cell
        elif want != want:
            assert g != g, cell
        else:
            assert g == want, cell


@pytest.mark.parametrize(
    "price,want",
    [
        (1.005, Decimal("1.01")), (2.675, Decimal("2.68")), (0.004, Decimal("0.00")), (-3.5, Decimal("-3.50")),
        (0.125, Decimal("0.13")), (9999999999.99, Decimal("9999999999.99")), (9999999999.995, None),
        (1e10, None), (float("nan"), None), (float("inf"), None), (float("-inf"), None),
    ],
)
def test_price_to_decimal(spark, price, want):
    assert _one(spark, [price], price_to_decimal, "double") == [want]


# made-up addresses for the test
EMAILS = {
    "a@b.c": True, "A@B.C": True, "a@b..c": True, "a.b@c.d": True, "a@.b.c": True, "a b@c.d": True,
    "a@b": False, "a@.c": False, "a@b.": False, "@b.c": False, "a@@b.c": False, "a@b@c.d": False,
    "a b@c.d": False, "a@b.c ": False, "a\t@b.c": False, "a@b.c\n": False, "a@b.c\r": False,
    "a@b\x0b.c": False, "a@b.\x0cc": False, "": False, None: False,
}


def test_email_shape(spark):
    assert _one(spark, list(EMAILS), email_is_valid) == list(EMAILS.values())


def test_length_and_store_text(spark):
    cells = ["x" * 255, "x" * 256, "x" * 255 + "   ", "x" * 254 + "é", "é" * 256, " " * 300]
    assert _one(spark, cells, over_length) == [False, True, False, False, True, False]
    stored = _one(spark, cells, store_text)
    assert stored == ["x" * 255, "x" * 256, "x" * 255, "x" * 254 + "é", "é" * 256, " " * 255]


def test_fold_ascii_case(spark):
    assert _one(spark, ["AbC@Ex.COM", "ÉCOLE@x.y"], fold_ascii_case) == ["abc@ex.com", "École@x.y"]
