"""Parse and format manually maintained CSV files stored in a string column.

Spark's CSV source applies one schema to all files and does not expose the number of cells in a row. These files
each have their own header and rows of varying length, so they are parsed with two regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long notes.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
)
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?+(.*)'


def split_csv_records(content: Column) -> Column:
    """Split file content into records, preserving order and dropping the byte-order mark and blank lines."""
    records = F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 1)
    return F.filter(records, lambda record: record.rlike(r"(?U)\S"))


def parse_csv_record(record: Column) -> Column:
    """Split a record into cells. A cell is quoted only if it starts with a quote; backslashes are literal."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def format_csv_record(cells: Column) -> Column:
    """Join an array of strings into a CSV record, quoting cells only where needed."""

    def quote_if_needed(cell: Column) -> Column:
        escaped = F.replace(cell, F.lit('"'), F.lit('""'))
        return F.when(
            cell.rlike(r'[",\r\n]'), F.concat(F.lit('"'), escaped, F.lit('"'))
        ).otherwise(cell)

    return F.array_join(F.transform(cells, quote_if_needed), ",", "")


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)
