"""Writing result tables and reading them back.

Every job writes its tables with Spark's ``overwrite`` mode, so a rerun replaces the
previous output, and then serves from the written files: the written table is the
hand-off point and cuts the lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def write_table(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``df`` to ``path`` as Parquet or ORC, replacing earlier contents."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write ``df`` and return the written table."""
    write_table(df, path, fmt)
    return spark.read.format(fmt).load(path)


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, taken from the session's ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system, so it is never invented there.
    A local session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="squadstats-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """Output folder of one job, stable within this application, unique across apps.

    Reruns in the same application replace their outputs; two applications sharing
    the checkpoint folder never write into each other's.
    """
    app = spark.sparkContext.applicationId
    return f"{work_root(spark)}/squadstats/{app}/{job}"


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{job_folder(spark, job)}/run-{uuid.uuid4().hex[:12]}"



def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The result keeps its partitions and row order when read again, and a lost
    executor re-reads it instead of recomputing the plan.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
