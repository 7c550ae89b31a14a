"""Column layouts of the landed (all-text) inputs, bound by position."""

from __future__ import annotations

from pyspark.sql import types as T

# Landed player CSV, in file order.
PLAYER_FIELDS = (
    "row_index", "id", "name", "age", "nationality", "overall", "potential", "club", "value",
    "wage", "pac", "sho", "pas", "dri", "def", "phy", "game_version", "year",
)

# Landed ranking CSV, in file order.
RANKING_FIELDS = (
    "id", "rank", "country_full", "country_abrv", "total_points", "previous_points",
    "rank_change", "confederation", "rank_date",
)

# Stored new-player topic: one message per row.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def all_text(fields: tuple[str, ...]) -> T.StructType:
    """A schema of nullable string columns with the given names."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])
