"""Parse CSV content stored in a string column.

``from_csv`` parses a single record and maps fields by position. A downloaded file has many records
and its own header, so it is split into records and cells here and mapped by name afterwards. The
patterns use possessive quantifiers to avoid backtracking and handle input of any length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all, replace, split, when

# Matches quoted text at the start of a cell, unquoted text, a lone carriage return, or a stray quote.
_RECORD_PATTERN = r'(?:(?<![^,\n"])"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
# Captures the contents of a quoted cell, or an entire unquoted cell, up to the delimiter.
_CELL_PATTERN = r'\G"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'


def split_csv_records(content: Column | str) -> Column:
    """Split CSV content into its header and records, preserving quoted newlines and dropping empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def count_records(content: str) -> int:
    """Count the records that :func:`split_csv_records` would find in a file, excluding the header."""
    return max(sum(1 for _ in re.finditer(_RECORD_PATTERN, content)) - 1, 0)


def split_csv_cells(record: Column) -> Column:
    """Split a record into cells and strip enclosing quotes. See :func:`unescape_cell` for unescaping."""
    parsed_cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN), 1)
    return when(record.contains('"'), parsed_cells).otherwise(split(record, ","))


def unescape_cell(cell: Column) -> Column:
    """Unescape doubled quotes in a cell, returning null if the cell is empty."""
    return when(cell != "", replace(cell, lit('""'), lit('"')))
