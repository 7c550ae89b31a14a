from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(c) if isinstance(c, str) else c
