"""Cell rules as built-in Spark expressions.

Delivered files carry text. The loader reads integers, prices and emails by
fixed rules that are stricter than Spark's own casts: Spark trims blanks and
accepts forms such as ``1d``, ``0x1p3`` or ``Inf`` that a delivered file must
not use. Each rule therefore gates the text with a regular expression and then
uses ``try_cast``, so everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored money type: 12 digits, 2 of them decimals.
MONEY = "decimal(12,2)"
# Stored text columns hold at most this many characters.
MAX_TEXT = 255

# A decimal literal: sign, digits with at most one point, optional exponent.
# \z (end of input) rather than $, which would also match before a final line
# break that the cast would then trim away.
_DECIMAL_CELL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The only non-numeric price cells that parse.
_SPECIAL_PRICES = ["NaN", "Inf", "-Inf", "Infinity", "+Infinity", "-Infinity"]
# Email shape: one @, text before it, and after it a dot with text on both
# sides; none of space, tab, LF, VT, FF or CR anywhere. \z, unlike $, does not
# match before a final line break.
_EMAIL = r"^[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int_cell(col: str | Column) -> Column:
    """Parse an integer cell to int, or null when it is not a plain 32-bit integer.

    Leading zeros and one leading ``+``/``-`` are accepted; blanks, points,
    exponents, other digits and values outside 32 bits give null.
    """
    c = _c(col)
    # The cast takes ASCII digits with at most one leading sign, but trims what stands around them.
    untrimmed = (c >= "+") & (c < ":") & F.substring(c, -1, 1).between("0", "9")
    return F.when(untrimmed, c.try_cast("int"))


def whole_number(col: str | Column) -> Column:
    """A number of any type as int, or null when it is not whole or needs more than 32 bits."""
    c = _c(col)
    return F.when(c == F.floor(c), c.try_cast("int"))


def parse_price_cell(col: str | Column) -> Column:
    """Parse a price cell to the nearest double, or null when it is not a number.

    Decimal literals and exactly NaN, Inf, -Inf, Infinity, +Infinity and
    -Infinity parse; blanks, commas, currency signs and words give null.
    """
    c = _c(col)
    return F.when(
        c.rlike(_DECIMAL_CELL) | c.isin(_SPECIAL_PRICES),
        c.try_cast("double"),
    )


def price_to_decimal(col: str | Column) -> Column:
    """Convert a double price to the stored money type.

    Spark takes the double's decimal text and rounds it to two places, halves
    away from zero (1.005 gives 1.01). NaN, infinities and values that need
    more than ten integer digits give null instead of failing.
    """
    return _c(col).try_cast(MONEY)


def email_is_valid(col: str | Column) -> Column:
    """True when an email has the accepted shape, tested as delivered."""
    c = _c(col)
    return F.coalesce(c.rlike(_EMAIL), F.lit(False))


def over_length(col: str | Column) -> Column:
    """True when text is longer than the stored width, ignoring trailing spaces."""
    return F.char_length(F.rtrim(_c(col))) > MAX_TEXT


def store_text(col: str | Column) -> Column:
    """Text as stored: excess made only of trailing spaces is cut; other text is unchanged."""
    c = _c(col)
    cut = (F.char_length(c) > MAX_TEXT) & (F.char_length(F.rtrim(c)) <= MAX_TEXT)
    return F.when(cut, F.substring(c, 1, MAX_TEXT)).otherwise(c)


def plain_key(col: str | Column) -> Column:
    """An integer id as plain decimal text, as violation reports show it."""
    return _c(col).cast("string")


def fold_ascii_case(col: str | Column) -> Column:
    """Fold ASCII letters A-Z to a-z and leave every other character alone."""
    return F.translate(_c(col), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
