"""Expressions for parsing CSV lines stored in a column.

``from_csv`` requires a schema up front, does not expose a line's field count, and fails on lines
with very many fields. These expressions avoid those limitations.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside double quotes."""
    if len(sep) != 1:
        raise ValueError("The separator must be one character")
    escaped_sep = re.escape(sep)
    # Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
    field_pattern = f'("(?:[^"]++|"")*+"|[^{escaped_sep}]*+){escaped_sep}'
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(sep)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), matched_fields).otherwise(
        F.split(line, escaped_sep, -1)
    )


def field_text(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def is_blank(line: Column) -> Column:
    """Return true for lines that are empty or contain only spaces."""
    return F.trim(line) == ""
