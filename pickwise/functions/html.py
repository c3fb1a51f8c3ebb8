"""Links and table rows of crawled HTML, read by one pass over a page's tags.

Spark's ``xpath`` needs well-formed XML, which crawled pages are not.  The tags are read as a browser reads them: a
``>`` inside a quoted attribute does not end the tag, text in comments, scripts and styles holds no tags, and a table
within a cell has rows and cells of its own.  Every part of a pattern keeps what it has matched, so the time grows with
the page's length whatever it holds.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = r"[^\s/>][^\s/>=]*+"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>))"""
_ATTRIBUTES = re.compile(rf"({_NAME})(?:\s*+=\s*+({_VALUE}))?+")
# A name with an equals sign needs a whole value: an open quote takes in the rest of the page.
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]*+{_NAME}(?:\s*+=\s*+{_VALUE}|(?!\s*+=)))*+)[\s/]*+>")
# Where a tag, a comment or another declaration may begin.
_OPENING = re.compile(r"<(?=[a-zA-Z/!?])")
_REFERENCE = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,31});")
#: Elements whose text holds no tags.
RAW_TEXT = ("script", "style", "textarea", "title")


def decode(text: str) -> str:
    """``text`` with its character references replaced; unknown names and those without a semicolon stay as written."""
    return _REFERENCE.sub(lambda m: html.unescape(m[0]), text)


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """(kind, content) of a page's text and tags, in order.

    The kind is ``text``, ``/name`` for an end tag, or the lower-case name of a start tag, whose content is its
    attributes as written.  A tag that is cut off by the page's end is left out, with all that its open quotes take in.
    """
    at = 0
    while at < len(page):
        opening = _OPENING.search(page, at)
        start = opening.start() if opening else len(page)
        if start > at:
            yield "text", page[at:start]
        if page.startswith("<!--", start):
            end = page.find("-->", start + 2)
            at = end + 3 if end >= 0 else len(page)
        elif tag := _TAG.match(page, start):
            name = tag[2].lower()
            yield tag[1] + name, tag[3]
            at = tag.end()
            if name in RAW_TEXT and not tag[1]:
                end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at)
                at = end.start() if end else len(page)
        elif page[start + 1:start + 2].isalpha():
            return
        else:  # a declaration or an end tag without a name
            end = page.find(">", start)
            at = end + 1 if end >= 0 else len(page)


def attribute(attributes: str, name: str) -> str | None:
    """The first value of attribute ``name``, references decoded; null when absent."""
    for key, value in _ATTRIBUTES.findall(attributes):
        if key.lower() == name:
            return decode(value[1:-1] if value[:1] in ("'", '"') else value)
    return None


def hrefs(page: str) -> list[str]:
    """The ``href`` of every ``<a>`` that has one, in document order."""
    found = (attribute(content, "href") for kind, content in tokens(page) if kind == "a")
    return [href for href in found if href is not None]


def table_rows(page: str, name: str, cell: int) -> list[dict]:
    """Every ``<tr>`` with attribute ``name``, in document order: its value, number of ``<td>``, text of one, and end.

    ``text`` is that of the cell with index ``cell``, nested elements' text included.  A row whose ``</tr>`` is missing
    is not ``closed``; the next row or the end of its table ends it.
    """
    found, texts = [], []
    # The open row of every table that is open here; rows outside tables come first.
    tables = [None]

    def end_cell(row: dict | None) -> None:
        if row and row["from"] is not None:
            if row["cells"] == cell + 1:
                row["text"] = decode("".join(texts[row["from"]:]))
            row["from"] = None

    for kind, content in tokens(page):
        row = tables[-1]
        if kind == "text":
            texts.append(content)
        elif kind == "table":
            tables.append(None)
        elif kind in ("tr", "/tr", "/table", "tbody", "/tbody", "thead", "/thead", "tfoot", "/tfoot"):
            end_cell(row)
            if row and kind == "/tr":
                row["closed"] = True
            tables[-1] = None
            if kind == "/table" and len(tables) > 1:
                tables.pop()
            elif kind == "tr":
                tables[-1] = {"value": attribute(content, name), "cells": 0, "text": None, "closed": False, "from": None}
                if tables[-1]["value"] is not None:
                    found.append(tables[-1])
        elif row and kind in ("td", "th", "/td", "/th"):
            end_cell(row)
            if kind == "td":
                row["cells"] += 1
                row["from"] = len(texts)
    return found


@F.arrow_udf(T.ArrayType(T.StringType()))
def page_hrefs(pages: pa.Array) -> pa.Array:
    """:func:`hrefs` of every page."""
    return pa.array([hrefs(page.as_py() or "") for page in pages], pa.list_(pa.string()))


_ROW = {"value": pa.string(), "cells": pa.int32(), "text": pa.string(), "closed": pa.bool_()}


def page_table_rows(name: str, cell: int):
    """A column function for :func:`table_rows` of every page."""

    @F.arrow_udf("array<struct<value: string, cells: int, text: string, closed: boolean>>")
    def rows(pages: pa.Array) -> pa.Array:
        found = [[{k: row[k] for k in _ROW} for row in table_rows(page.as_py() or "", name, cell)] for page in pages]
        return pa.array(found, pa.list_(pa.struct(list(_ROW.items()))))

    return rows
