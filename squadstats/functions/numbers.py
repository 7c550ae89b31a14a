"""Lenient number parsing: unreadable text becomes null instead of failing the job.

Spark 4 runs with ANSI casts, where a bad ``cast`` throws.  These helpers check the
text against a plain-number pattern first and then use ``try_cast``, so out-of-range
values are null as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import col

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Message fields allow no padding around it.
STRICT_INTEGER_TEXT = INTEGER_TEXT


def parse_integer(c: Column | str, data_type: str = "int") -> Column:
    """Optional sign and ASCII digits, surrounding spaces ignored; else null."""
    text = F.trim(col(c))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))


def parse_decimal(c: Column | str, data_type: str = "decimal(18,4)") -> Column:
    """A plain decimal number, surrounding spaces ignored; else null."""
    text = F.trim(col(c))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(data_type))


def parse_strict_long(c: Column | str) -> Column:
    """Sign and digits with no padding at all, as a BIGINT; else null."""
    text = col(c)
    return F.when(text.rlike(STRICT_INTEGER_TEXT), text.try_cast("bigint"))
