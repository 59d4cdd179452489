"""Parse CSV files stored in a string column when their headers are not known in advance.

Quoted fields may contain commas and escaped (doubled) quotes, but not line breaks.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_lines(content: Column) -> Column:
    """Split file content into non-empty lines, stripping the byte order mark and line endings."""
    text = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_csv_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes; see ``unquote``."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_csv_fields``. Empty fields become null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )


def parse_csv_header(lines: Column) -> Column:
    """Return the column names from the first line of ``split_csv_lines``, or null if there are no lines."""
    return F.transform(
        split_csv_fields(F.get(lines, 0)),
        lambda name: F.coalesce(unquote(name), F.lit("")),
    )
