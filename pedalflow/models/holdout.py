"""Deterministic train/test split for rides."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_ID_SUFFIXES = ("0", "1", "2")


def held_out(id_col: str) -> Column:
    """Return whether a row is in the test set, which covers 3/16 of hexadecimal ids.

    The split is deterministic, so assignments are stable as data is added. Rows with a null id go
    to the training set.
    """
    return F.expr(f"(right({id_col}, 1) IN {HOLDOUT_ID_SUFFIXES}) IS TRUE")
