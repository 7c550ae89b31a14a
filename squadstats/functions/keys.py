"""Row keys and edition labels.

A serving key is ``club!year``.  Club names may themselves contain ``!``, so keys are
always split at the last ``!``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import col

# The two parts of a serving key: everything up to the last '!', and the rest.
_KEY_PARTS = r"(?s)\A(.*)!([^!]*)\z"
# Prefix of edition labels, as in 'GAME 11'.
LABEL_PREFIX = "GAME "


def team_year(club: Column | str, year: Column | str) -> Column:
    """``club!year``; null when either part is null."""
    return F.concat(col(club), F.lit("!"), col(year).cast("string"))


def key_club(key: Column | str) -> Column:
    """The club of a ``club!year`` key (text before the last ``!``)."""
    k = col(key)
    return F.when(k.contains("!"), F.regexp_extract(k, _KEY_PARTS, 1))


def key_year_text(key: Column | str) -> Column:
    """The text after the last ``!`` of a key."""
    k = col(key)
    return F.when(k.contains("!"), F.regexp_extract(k, _KEY_PARTS, 2))


def edition_label(year: Column | str, prefix: str = LABEL_PREFIX) -> Column:
    """Label of the edition that covers ``year``: prefix and two digits of year + 1."""
    two_digits = F.lpad(F.pmod(col(year) + 1, F.lit(100)).cast("string"), 2, "0")
    return F.concat(F.lit(prefix), two_digits)


def decimal_edition_label(year: Column | str, prefix: str = LABEL_PREFIX) -> Column:
    """Label as the legacy serving layer wrote it: year + 1 as a decimal, ``2011.0``."""
    return F.concat(F.lit(prefix), F.format_string("%.1f", (col(year) + 1).cast("double")))
