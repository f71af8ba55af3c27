"""String parsing and formatting for CSV records and audit rows."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from changeledger.functions.columns import ColumnLike, as_column

# RFC 4180 field and record patterns. Possessive quantifiers keep matching linear and avoid stack
# overflows on long quoted fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?>"{_QUOTED_TEXT}"|[^",\r\n]*+)'
CSV_RECORD = rf"{_CSV_FIELD}(?:,{_CSV_FIELD})*+"

# First, middle and last lines of a multiline record (one with line breaks in quoted fields).
CSV_FIRST_LINE = rf'(?:{_CSV_FIELD},)*+"{_QUOTED_TEXT}'
CSV_MIDDLE_LINE = rf'{_QUOTED_TEXT}(?:",{CSV_FIRST_LINE})?'
CSV_LAST_LINE = rf'{_QUOTED_TEXT}"(?:,{_CSV_FIELD})*+\r?'

# Accepted value formats in landing files. A plain cast would also accept padded strings,
# scientific notation, dates without a time and "yes".
_TYPE_PATTERNS = {
    TimestampNTZType: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d",
    DecimalType: r"[+-]?(?:\d++\.?\d*+|\.\d++)",
    LongType: r"[+-]?\d++",
    BooleanType: r"true|false",
}


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def to_text(value: ColumnLike, data_type: DataType) -> Column:
    """Format as a string: amounts with two decimals, timestamps to seconds, lowercase booleans."""
    text = as_column(value).cast("string")
    return (
        F.substring_index(text, ".", 1)
        if isinstance(data_type, TimestampNTZType)
        else text
    )


def from_text(text: ColumnLike, data_type: DataType) -> Column:
    """Strictly parse `text` as `data_type`, returning null if malformed or out of range."""
    if isinstance(data_type, StringType):
        return as_column(text)
    return F.when(
        is_full_match(text, _TYPE_PATTERNS[type(data_type)]),
        as_column(text).try_cast(data_type),
    )


def parse_csv_fields(record: ColumnLike) -> Column:
    """Split a well-formed CSV record into fields. Empty fields, quoted or not, become null.

    Avoids `from_csv`, where a record containing U+FFFF corrupts subsequent records.
    """
    pattern = rf'\G"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(pattern))
    return F.transform(
        fields,
        lambda field: F.when(field != "", F.replace(field, F.lit('""'), F.lit('"'))),
    )


def sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def normalize_identifier(text: ColumnLike) -> Column:
    """Remove spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase + " ", string.ascii_lowercase)
