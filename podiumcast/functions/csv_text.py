"""Parse CSV content stored in a string column into lines, fields and typed values.

Spark's CSV reader maps columns by position, which gives wrong results when column order differs
between files. Splitting each record into an array lets it be mapped using its own file's header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEADER_PREFIX_PATTERN = "^[\ufeff\r\n]+"
_FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*),'

# Regex for valid values of each type. The first capture group is the part to cast.
_TYPE_PATTERNS = {
    "double": r"(?i)^\s*([+-]?(?:(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?|inf(?:inity)?))\s*\z",
    "date": r"^([0-9]{4}-[0-9]{2}-[0-9]{2})\z",
    "timestamp_ntz": r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z",
}


def split_csv_lines(text: Column) -> Column:
    """Split file content into non-empty lines, removing the byte-order mark and line endings."""
    return F.array_remove(
        F.split(F.regexp_replace(text, _HEADER_PREFIX_PATTERN, ""), "\r?\n"), ""
    )


def csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields without trimming whitespace."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def parse_csv_records(lines: Column) -> Column:
    """Parse each line after the header into an array of fields."""
    return F.transform(F.slice(lines, 2, F.size(lines)), csv_fields)


def join_fields(fields: Column) -> Column:
    """Join fields with newlines, which no field contains. A string is far smaller to shuffle than an array."""
    return F.array_join(fields, "\n")


def split_fields(text: Column) -> Column:
    """Split the output of ``join_fields`` back into an array of fields."""
    return F.split(text, "\n")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to the Spark type ``data_type``. Empty, NaN and unparseable values become null.

    Integers may be formatted like ``5.0``, as some writers do for columns with missing values.
    """
    if data_type == "string":
        return F.nullif(field, F.lit(""))
    if data_type in ("int", "bigint"):
        number = cast_field(field, "double")
        return F.when(number % 1 == 0, number.try_cast(data_type))
    return F.nullif(
        F.regexp_extract(field, _TYPE_PATTERNS[data_type], 1), F.lit("")
    ).try_cast(data_type)
