"""Column expressions for parsing raw CSV text with RFC 4180 quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column types in widening order: each can represent every value of the preceding types.
CELL_TYPES = ("int", "bigint", "double", "string")

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'
_CELL_AND_COMMA_PATTERN = rf"({_QUOTED_CELL_PATTERN}|[^,]*+),"
_CELL_PATTERN = rf"(?:{_QUOTED_CELL_PATTERN}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_filled(line: Column) -> Column:
    """Check whether a line contains anything other than spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) != ""


def text_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR, dropping blank lines."""
    return F.filter(F.split(text, r"\r\n|\r|\n"), is_filled)


def split_csv_records(text: Column) -> Column:
    """Split CSV text on LF or CRLF outside quoted cells, dropping blank records."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), is_filled)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted cell, indicating a multiline record."""
    return line.rlike(
        rf'\A(?:(?:{_QUOTED_CELL_PATTERN}|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
    )


def cells(line: Column) -> Column:
    """Split a line into any number of unquoted, untrimmed cells. Empty cells become null."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CELL_AND_COMMA_PATTERN)
    )
    return F.transform(raw_cells, _parse_cell)


def infer_cell_type_index(cell: Column) -> Column:
    """Return the ``CELL_TYPES`` index of the narrowest type that fits, or null for a null cell."""
    is_integer = cell.rlike(_INTEGER_PATTERN)
    return (
        F.when(is_integer & cell.try_cast("int").isNotNull(), CELL_TYPES.index("int"))
        .when(
            is_integer & cell.try_cast("bigint").isNotNull(), CELL_TYPES.index("bigint")
        )
        .when(cell.rlike(_NUMBER_PATTERN), CELL_TYPES.index("double"))
        .when(cell.isNotNull(), CELL_TYPES.index("string"))
    )


def type_name_from_index(width: Column) -> Column:
    """Map a column's maximum ``infer_cell_type_index`` to a type name, or 'string' if null."""
    return F.coalesce(F.get(F.lit(list(CELL_TYPES)), width), F.lit("string"))


def _parse_cell(cell: Column) -> Column:
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
