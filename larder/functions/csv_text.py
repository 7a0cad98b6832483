"""Parse CSV text stored in a column.

Each landed export has its own header, but Spark's CSV reader applies one header to all its input
and cannot parse a whole file from a column value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def split_records(content: Column) -> Column:
    """Split CSV content into raw records, skipping empty lines. Quoted fields may span lines."""
    return F.regexp_extract_all(strip_bom(content), F.lit(_RECORD), 0)


def first_record(content: Column) -> Column:
    """Return the first record as in :func:`split_records`, or null, without splitting the rest."""
    return F.regexp_substr(strip_bom(content), F.lit(_RECORD))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_open_quote(line: Column) -> Column:
    """Whether a line ends inside a quoted field, as when that field goes on in the next line."""
    return line.contains('"') & ~line.rlike(
        rf"^{_CLOSED_FIELD}(?:[,\r]{_CLOSED_FIELD})*+\z"
    )


def strip_bom(text: Column) -> Column:
    """Remove a leading byte-order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
