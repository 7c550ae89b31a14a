"""Where rows go: small sides broadcast after a size check, single-file inputs spread
over the cores before CPU-heavy parsing, running sums over ranges of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.outputs import checkpoint

# Largest side broadcast to every task.  Ranking lookups (countries x years), the
# edition list and page lists stay far below it.
DEFAULT_BROADCAST_ROWS = 500_000
DEFAULT_BROADCAST_BYTES = 128 << 20


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Write ``small`` to the checkpoint folder, so that it is computed once, measure it and mark it
    for broadcast; beyond ``max_rows`` or ``max_bytes`` leave it to a shuffle join (with adaptive
    skew handling).
    """
    written = checkpoint(small)
    rows, size = written.agg(F.count("*"), F.coalesce(F.sum(_row_bytes(written)), F.lit(0))).first()
    return F.broadcast(written) if rows <= max_rows and size <= max_bytes else written


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: values of any length are measured, all others count as 8."""
    size = F.lit(8 * len(df.columns)).cast("long")
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            value = F.to_json(F.struct(value))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work (parsing pages or
    messages) when the input has fewer partitions than the session's parallelism,
    as a single large file does.  Inputs already split into enough partitions, as
    large tables are, are left alone and cost no shuffle.  Call it right behind a table's scan:
    asking a frame for its partitions runs the shuffles before it.  A streaming input is left
    as it is; its micro-batches are spread when they are processed.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def deal_out(df: DataFrame, tasks_per_core: int = 4) -> DataFrame:
    """Deal rows evenly over several tasks a core, whatever partitions they come in.  For work that
    costs far more than moving the rows: a scan may have many partitions and yet all rows in a few of
    them, because a file's row groups aren't split and a filter may keep the rows of few files.
    """
    return df.repartition(tasks_per_core * df.sparkSession.sparkContext.defaultParallelism)


def with_sum_before(df: DataFrame, groups: list[str], order: Column, amount: str, name: str) -> DataFrame:
    """``df`` with the sum of ``amount`` over the rows of the same ``groups`` that come earlier in ``order``.

    Rows are dealt into ranges.  Each task sums its own range, and what earlier ranges hold is
    added, so a group of any size is spread over many tasks.  No two rows of a group may be equal in ``order``.
    """
    parted = df.repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id())
    ranges = checkpoint(parted)
    none = F.lit(0).cast("long")
    earlier = lambda window: F.coalesce(F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), none)
    sums = ranges.groupBy(*groups, "_range").agg(F.sum(amount).alias(amount))
    starts = sums.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_range").alias("_of"), earlier(Window.partitionBy(*groups).orderBy("_range")).alias("_start"))
    same = F.col("_range") == F.col("_of")
    for group in groups:
        same &= F.col(group).eqNullSafe(F.col(f"_{group}"))
    within = ranges.withColumn(name, earlier(Window.partitionBy(*groups, "_range").orderBy(order)))
    return within.join(bounded_broadcast(starts), same).select(*df.columns, (F.col("_start") + F.col(name)).alias(name))
