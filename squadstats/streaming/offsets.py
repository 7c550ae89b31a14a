"""How far a topic has been counted.

Offsets are unique only within a partition of the topic, so a place in it is an offset for each
partition.  A topic without partitions, such as a folder of message files, has one: number 0.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTITION = "topic_partition"
#: SQL type of a stored place.
STORED_PLACE = f"array<struct<{PARTITION}:int,msg_offset:long>>"
#: The last message counted, in a topic with one partition or in each.  None: no message.
Place = int | Mapping[int, int] | None


def by_partition(place: Place) -> dict[int, int]:
    """The last offset counted in each partition; of partitions that are left out, none is."""
    if place is None:
        return {}
    return dict(place) if isinstance(place, Mapping) else {0: place}


def with_partition(messages: DataFrame) -> DataFrame:
    """``messages`` with their ``topic_partition``, 0 if they come without one."""
    return messages if PARTITION in messages.columns else messages.withColumn(PARTITION, F.lit(0))


def is_after(place: Place, field: Callable[[str], Column] = F.col) -> Column:
    """Whether a message comes after ``place``; ``field`` gives its columns.  Scans can skip by this condition."""
    counted = by_partition(place)
    later = ~field(PARTITION).isin(list(counted)) if counted else F.lit(True)
    for partition, offset in counted.items():
        later |= (field(PARTITION) == partition) & (field("msg_offset") > offset)
    return later
