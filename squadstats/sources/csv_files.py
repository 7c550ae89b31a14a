"""CSV landings: comma separated, one header line, double quotes, doubled inner quotes.

Whitespace is kept exactly as written; Spark's CSV writer trims it unless told not to.
Quoted fields may span lines, so reads parse each file as a whole (``multiLine``);
a landing has files of a bounded number of rows, so the read stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A file is read by one task, so none may hold more rows than this.
ROWS_PER_FILE = 1_000_000

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder, replacing earlier files."""
    df.write.mode("overwrite").options(**_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read one or more CSV folders binding columns by position to ``schema``,
    skipping header lines."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
