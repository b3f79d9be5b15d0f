"""Extract the visible text of web pages, preserving their layout.

Each page is parsed into a tree and hidden elements are dropped. The rest is rendered with blank lines between
paragraphs, indented list items with markers, and table cells in aligned columns. Menus and footers are
visible, so they are retained. Pages are rendered within their input partitions, with no shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column

from tideline.llm.batches import map_slices, sanitize_utf8
from tideline.llm.html_layout import render

SLICE_BYTES = 1 << 20


def extract_visible_text(html: Column | str) -> Column:
    """Return the full visible text of a page of any length or depth, or '' if it is null, empty or has none.

    Malformed markup is repaired and never raises an error. This is a column function, so duplicate rows
    produce duplicate results and other columns are unaffected.
    """

    def render_pages(pages: pa.Array) -> pa.Array:
        return pa.array([render(page) for page in pages.to_pylist()], pa.string())

    return map_slices(sanitize_utf8(html), render_pages, "string", SLICE_BYTES)
