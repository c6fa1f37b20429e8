"""DataFrame-level cleaning transformations, for use with ``DataFrame.transform``.

Each is a single projection, regardless of how many columns it changes.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from shelfmatch.functions import prices, text
from shelfmatch.functions.lookup import named_column


def map_columns(
    frame: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each named top-level column with the result of applying ``func`` to it."""
    return frame.withColumns({name: func(named_column(name)) for name in columns})


def string_columns(frame: DataFrame) -> list[str]:
    return [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]


def upper_strings(frame: DataFrame) -> DataFrame:
    """Upper-case every string column, leaving other types unchanged."""
    return map_columns(frame, string_columns(frame), text.upper_case)


def fold_accents(frame: DataFrame, columns: Iterable[str]) -> DataFrame:
    return map_columns(frame, columns, text.fold_accents)


def clean_text(frame: DataFrame, column: str, into: str | None = None) -> DataFrame:
    """Strip JSON artifacts and punctuation from a column, in place or ``into`` a new one."""
    return frame.withColumn(into or column, text.clean_text(column))


def remove_terms(
    frame: DataFrame,
    column: str,
    terms: Sequence[str] = text.NOISE_TERMS,
    *,
    into: str | None = None,
    case_sensitive: bool = False,
    regex: bool = False,
) -> DataFrame:
    """Remove whole words from a column, in place or ``into`` a new one."""
    cleaned = text.remove_terms(
        column, terms, case_sensitive=case_sensitive, regex=regex
    )
    return frame.withColumn(into or column, cleaned)


def parse_prices(
    frame: DataFrame, column: str, *, into: str | None = None, rounded: bool = False
) -> DataFrame:
    """Parse a column of price strings as doubles, in place or ``into`` a new one."""
    price = prices.parse_price(column)
    return frame.withColumn(
        into or column, prices.round_price(price) if rounded else price
    )
