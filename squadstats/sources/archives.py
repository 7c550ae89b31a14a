"""Downloaded ranking archives: ZIP or gzip, recognised by their leading bytes.

Archive names are not trusted (a ZIP may be called ``.gz``).  Each archive is one row
of a binary table; ``mapInPandas`` unpacks the archives of a partition and parses the
CSV members, so archives are spread over tasks like any other rows.  A compressed
stream cannot be split, so one archive is always read by one task.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .._shipping import ship_with_tasks
from ..schemas import RANKING_FIELDS

ROWS_PER_BLOCK = 10_000
ZIP_MAGIC = b"PK\x03\x04"
GZIP_MAGIC = b"\x1f\x8b"

UNPACKED_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in RANKING_FIELDS],
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("problem", T.StringType()),
    ]
)


#: A line put behind each CSV, which an unclosed quote swallows.
END = "\0"


def _csv_lines(data: bytes) -> Iterator[list[str]]:
    """Data lines of one CSV member and a line END, header and blank lines dropped, fields as written."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(io.BytesIO(data + b"\n" + END.encode()), encoding="utf-8", newline="")
    lines = (fields for fields in csv.reader(text, delimiter=",", quotechar='"', doublequote=True) if fields)
    first = next(lines)
    return lines if first != [END] else iter([first])


def _check_end(data: bytes) -> None:
    """Raise if the CSV can't be read up to its end."""
    last = None
    for last in _csv_lines(data):
        pass
    if last != [END]:
        raise ValueError("a quote is not closed")


def _members(content: bytes) -> list[tuple[str | None, bytes]]:
    """(member name, bytes) of each CSV inside an archive; raises if unreadable."""
    if content.startswith(ZIP_MAGIC):
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (info.filename, archive.read(info))
                for info in archive.infolist()
                if not info.is_dir()
            ]
    if content.startswith(GZIP_MAGIC):
        return [(None, gzip.decompress(content))]
    raise ValueError("neither a ZIP nor a gzip archive")


def _unpack_one(name: str, fetched_at, content: bytes) -> Iterator[tuple]:
    """A row for each data line; a problem instead for a line without nine fields, or for an
    archive that can't be unpacked and read completely.
    """
    no_fields = [None] * len(RANKING_FIELDS)
    try:
        members = _members(content)
        for _, data in members:
            _check_end(data)
    except Exception as err:  # whatever is wrong with it, the other archives are read
        yield (name, None, None, *no_fields, fetched_at, f"{type(err).__name__}: {err}")
        return
    for member, data in members:
        for line_no, fields in enumerate(_csv_lines(data), start=1):
            if fields == [END]:
                continue
            if len(fields) == len(no_fields):
                yield (name, member, line_no, *fields, fetched_at, None)
            else:
                yield (name, member, line_no, *no_fields, fetched_at, f"line {line_no} has {len(fields)} fields")


def _unpack_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [f.name for f in UNPACKED_SCHEMA.fields]
    for batch in batches:
        for name, fetched_at, content in zip(batch["archive_name"], batch["fetched_at"], batch["content"]):
            rows = _unpack_one(name, fetched_at, bytes(content) if content is not None else b"")
            while block := list(islice(rows, ROWS_PER_BLOCK)):
                yield pd.DataFrame(block, columns=columns)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per CSV data line of every archive (archive_name, fetched_at, content).

    Readable lines have ``problem`` null.  An unreadable archive contributes a single row naming
    it, and a line without nine fields one with its number, both with ``problem`` set and no fields.
    """
    return archives.select("archive_name", "fetched_at", "content").mapInPandas(_unpack_batches, UNPACKED_SCHEMA)


def archive_rows(unpacked: DataFrame) -> DataFrame:
    """The raw ranking lines of readable archives."""
    return unpacked.filter(F.col("problem").isNull()).drop("problem")


def append_new_archives(spark, rows: DataFrame, path: str) -> None:
    """Append the rows of archives that the folder at ``path`` does not hold yet, known by name
    and download time: a rerun appends nothing twice, and a later download of a name is appended."""
    try:
        present = spark.read.parquet(path).select(F.col("archive_name").alias("known_name"), F.col("fetched_at").alias("known_at")).distinct()
        same = F.col("archive_name").eqNullSafe(F.col("known_name")) & F.col("fetched_at").eqNullSafe(F.col("known_at"))
        rows = rows.join(present, same, "left_anti")
    except AnalysisException:
        pass
    rows.write.mode("append").parquet(path)


def archive_problems(unpacked: DataFrame) -> DataFrame:
    """Names of archives that could not be unpacked, or not all of whose lines, with the reason."""
    return unpacked.filter(F.col("problem").isNotNull()).select("archive_name", "problem")


ship_with_tasks(__name__)
