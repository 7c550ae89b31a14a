"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.  ``queries``
applies them to a folder of tables.  Python that runs in tasks is sent along with them, so
executors need no installed copy of this package.
"""

from .._shipping import ship_with_tasks

ship_with_tasks(__name__)
