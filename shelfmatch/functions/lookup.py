"""Helpers for looking up map values and columns by name."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup(mapping: Mapping[str, float], key: Column | str) -> Column:
    """Return the value of ``key`` in ``mapping``, or null if it is missing."""
    keys = F.lit(list(mapping)).cast("array<string>")
    values = F.lit([float(value) for value in mapping.values()]).cast("array<double>")
    return F.try_element_at(F.map_from_arrays(keys, values), key)


def named_column(name: str) -> Column:
    """Reference a top-level column by its exact name, escaping any dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
