"""Parsing and normalization of prices in Brazilian notation."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY_PREFIX = "R$ "

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "12d" and hexadecimal numbers.
_DECIMAL_NUMBER = (
    r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)


def parse_price(text: Column | str) -> Column:
    """Parse ``R$ 1.299,90`` as 1299.9, returning null for anything that is not a finite number.

    Every dot is treated as a thousands separator, so ``1299.90`` parses as 129990.
    """
    normalized = F.translate(F.replace(text, F.lit(CURRENCY_PREFIX)), ",.", ".")
    number = F.regexp_extract(normalized, _DECIMAL_NUMBER, 1).try_cast("double")
    return F.when(
        F.abs(number) <= sys.float_info.max, number + 0.0
    )  # Adding zero turns -0.0 into 0.0.


def round_price(price: Column | str) -> Column:
    """Round to cents, with ties rounded away from zero."""
    return F.round(price, 2)


def positive_price(price: Column) -> Column:
    """Return the price if positive, otherwise null, since zero and negative values are not valid market prices."""
    return F.when(price > 0, price)


def price_key(price: Column) -> Column:
    """Return the join key for price matching: the price as a 32-bit float. Zero means "no price" and maps to null."""
    return F.when(price != 0, price.cast("float"))
