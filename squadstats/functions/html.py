"""Reading the flat listing table of a stored page with column expressions.

The listing is one flat table, so regular expressions on the JVM side are enough:
find the first ``tbody``, split it at ``<tr`` and each row at ``<td``.  Only character
references need Python: :func:`unescape` is an Arrow-batched pandas UDF over
``html.unescape``, applied to the three text fields that can carry them.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from .._shipping import ship_with_tasks
from ._cols import col

# Presence of a tbody start tag.
_HAS_TBODY = r"(?i)<tbody(?=[\s>/])"
# Content of the first tbody: from its start tag to its end tag (or the end of the page).
_FIRST_TBODY = r"(?i)<tbody(?:[\s/][^>]*)?>((?:[^<]++|<(?!/tbody\s*>))*+)"
_TR_START = r"(?i)<tr(?=[\s>/])"
_TD_START = r"(?i)<td(?=[\s>/])"
_CELL_END = r"(?is)</td\s*>.*\z"
# What a start tag holds behind its name; quoted values may hold a '>'.
_ATTRIBUTES = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+"""
_REST_OF_START_TAG = rf"(?s)\A{_ATTRIBUTES}>"
_ANY_TAG = rf"(?s)<{_ATTRIBUTES}>"
_WHITESPACE = r"[\s\u00A0]+"
# More pieces than a text can have.
_ALL = 1 << 30


def has_tbody(page: Column | str) -> Column:
    """True when the page has a ``tbody`` element (null page gives null)."""
    return col(page).rlike(_HAS_TBODY)


def first_tbody(page: Column | str) -> Column:
    """Inner HTML of the first ``tbody`` element, or null when there is none."""
    p = col(page)
    return F.when(has_tbody(p), F.regexp_extract(p, _FIRST_TBODY, 1))


def _pieces_after(text: Column, start_pattern: str) -> Column:
    """Pieces of ``text`` that follow each match of ``start_pattern``, in order."""
    return F.slice(F.split(text, start_pattern), 2, _ALL)


def table_rows(tbody: Column | str) -> Column:
    """Array with one element per ``tr`` of a table body, each the text after ``<tr``."""
    return _pieces_after(col(tbody), _TR_START)


def row_cells(row: Column | str) -> Column:
    """Array with the inner HTML of each ``td`` of a row."""
    pieces = _pieces_after(col(row), _TD_START)
    return F.transform(
        pieces,
        lambda p: F.regexp_replace(F.regexp_replace(p, _REST_OF_START_TAG, ""), _CELL_END, ""),
    )


def count_cells(row: Column | str) -> Column:
    """Number of ``td`` elements in a row."""
    return F.size(_pieces_after(col(row), _TD_START))


def first_tag(fragment: Column | str, tag: str) -> Column:
    """The first start tag named ``tag`` in the fragment, or null."""
    pattern = rf"(?is)<{tag}(?=[\s>/]){_ATTRIBUTES}>"
    f = col(fragment)
    return F.when(f.rlike(pattern), F.regexp_extract(f, pattern, 0))


def attribute(tag: Column | str, name: str) -> Column:
    """Value of attribute ``name`` in a start tag, quoted or not, or null."""
    t = col(tag)
    double = rf'(?is)\s{name}\s*=\s*"([^"]*)"'
    single = rf"(?is)\s{name}\s*=\s*'([^']*)'"
    plain = rf"(?is)\s{name}\s*=\s*([^\s\"'>]+)"
    return F.when(t.rlike(double), F.regexp_extract(t, double, 1)).when(
        t.rlike(single), F.regexp_extract(t, single, 1)
    ).when(t.rlike(plain), F.regexp_extract(t, plain, 1))


def first_link_text(fragment: Column | str) -> Column:
    """Text inside the first ``a`` element, tags removed; null when there is no link."""
    pattern = rf"(?is)<a(?=[\s>/]){_ATTRIBUTES}>(.*?)(?:</a\s*>|\z)"
    f = col(fragment)
    return F.when(f.rlike(pattern), F.regexp_replace(F.regexp_extract(f, pattern, 1), _ANY_TAG, ""))


def without_tags(fragment: Column | str) -> Column:
    """Text of a fragment, its character references not yet decoded."""
    return F.regexp_replace(col(fragment), _ANY_TAG, "")


def without_whitespace(text: Column | str) -> Column:
    """A text without white space, non-breaking spaces included."""
    return F.regexp_replace(col(text), _WHITESPACE, "")


@pandas_udf(T.StringType())
def unescape(text: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;``, ``&#39;``, ``&quot;`` ...)."""
    needs = text.map(lambda s: isinstance(s, str) and "&" in s).astype(bool)
    out = text.copy()
    out[needs] = text[needs].map(_html.unescape)
    return out


ship_with_tasks(__name__)
