"""Parse a column of CSV file contents into records and cells, with RFC 4180 quoting.

Spark's CSV reader requires the same header in all files. These expressions handle batches whose headers vary by file.
The parsing patterns use possessive quantifiers, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_UNQUOTED_CELL = r'(?:[^",\r\n]++|\r(?!\n))*+'
_CELL = f"(?:{_QUOTED_CELL}|{_UNQUOTED_CELL})"
_VALID_QUOTING = rf"\A{_CELL}(?:(?:,|\r?\n){_CELL})*+\z"
_RECORD = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))++'


def strip_bom(content: Column) -> Column:
    return F.when(
        content.startswith("\N{BYTE ORDER MARK}"), F.substr(content, F.lit(2))
    ).otherwise(content)


def has_valid_quoting(text: Column) -> Column:
    """Return true if quotes only enclose whole cells and embedded quotes are escaped by doubling."""
    return ~text.contains('"') | text.rlike(_VALID_QUOTING)


def split_records(content: Column) -> Column:
    """Split file content into non-empty records. A line break inside quotes doesn't end a record."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the first non-empty record, or null, without scanning the rest of the file."""
    return F.regexp_substr(content, F.lit(_RECORD))


def split_cells(record: Column) -> Column:
    """Split a record with valid quoting into untrimmed cell values."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    inner_text = F.substr(cell, F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def header_name(cell: Column) -> Column:
    """Normalize a header cell to a column name: trim whitespace, lowercase and replace spaces with underscores."""
    return F.translate(
        F.lower(F.regexp_replace(cell, r"(?U)\A\s+|\s+\z", "")), " ", "_"
    )
