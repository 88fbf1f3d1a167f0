"""Labels for trip feed codes, months and seasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column

# Labels for the feed's user_type and ageRange codes, indexed by code (0-based).
USER_TYPES = ("undefined", "annual", "occasional", "employee")
AGE_BANDS = ("undefined", "0-16", "17-18", "19-26", "27-40", "41-65", "over 65")

# Months and calendar quarters, in order.
MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
SEASONS = ("winter", "spring", "summer", "autumn")


def _label(labels: tuple[str, ...], index: Column) -> Column:
    return F.get(F.lit(list(labels)), index)


def user_type_label(code: ColumnOrName) -> Column:
    """Return the label for a user type code, or null if the code is unknown."""
    return _label(USER_TYPES, as_column(code))


def age_label(code: ColumnOrName) -> Column:
    """Return the label for an age band code, or null if the code is unknown."""
    return _label(AGE_BANDS, as_column(code))


def month_label(month: ColumnOrName) -> Column:
    """Return the three-letter abbreviation of a month given as a number or numeric string."""
    return _label(MONTHS, as_column(month).try_cast("int") - 1)


def season(month: ColumnOrName) -> Column:
    """Return the season of a month. Seasons are calendar quarters, so March is winter."""
    quarter = F.ceil(as_column(month).try_cast("int") / 3).cast("int")
    return _label(SEASONS, quarter - 1)
