"""Shipping executor-side Python with the tasks that run it.

Pandas UDFs and ``mapInPandas`` functions run in Python workers on the executors.
Registering their module for pickling by value sends the functions with each task,
so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def print_lines(df: DataFrame, column: str) -> None:
    """Print every value of a text column where its row is, to the console output of the tasks."""

    def show(rows) -> None:
        for row in rows:
            print(row[0], flush=True)

    df.select(column).foreachPartition(show)


ship_with_tasks(__name__)
