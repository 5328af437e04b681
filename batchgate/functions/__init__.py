"""Column expressions for delivered cells: parsing, money and text rules."""

from batchgate.functions.cells import (
    email_is_valid,
    fold_ascii_case,
    over_length,
    parse_int_cell,
    parse_price_cell,
    plain_key,
    price_to_decimal,
    store_text,
    whole_number,
)

__all__ = [
    "email_is_valid",
    "fold_ascii_case",
    "over_length",
    "parse_int_cell",
    "parse_price_cell",
    "plain_key",
    "price_to_decimal",
    "store_text",
    "whole_number",
]
