"""Parsers for values in the feeds' file names and string fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column


def trip_file_period(file_name: ColumnOrName) -> Column:
    """Extract the period from a trip file name: everything before the first underscore."""
    return F.substring_index(file_name, "_", 1)


def station_file_period(file_name: ColumnOrName) -> Column:
    """Extract the period from a station file name: the six digits before ``.json``, or null."""
    return F.regexp_substr(file_name, F.lit(r"\d{6}(?=\.json\z)"))


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string like `` -3.70``; null for decimal commas, exponents or other forms."""
    text = as_column(text)
    return F.when(text.rlike(r"^ *[+-]?\d+(?:\.\d+)? *\z"), text.try_cast("double"))


def postal_code(text: ColumnOrName) -> Column:
    """Return the trimmed postal code, or null if it is not five digits."""
    return F.when(as_column(text).rlike(r"^ *\d{5} *\z"), F.trim(text))
