"""Boolean helpers for flags read from files with loose typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text spellings of a true flag; anything else, null included, is false.
TRUE_SPELLINGS = ("True", "true", "1")


def normalize_boolean(df: DataFrame, column: str) -> Column:
    """A never-null boolean from a flag column of any type.

    Booleans pass through, numbers are true when equal to 1, and text is true
    only for ``True``, ``true`` or ``1`` (a plain cast would also accept
    ``yes`` or ``TRUE``).
    """
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, T.BooleanType):
        pred = c
    elif isinstance(dtype, T.NumericType):
        pred = c == 1
    else:
        pred = c.cast("string").isin(*TRUE_SPELLINGS)
    return F.coalesce(pred, F.lit(False))
