"""SHA-256 row digests and order-independent digests of groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start positions of two slices of 15 hex digits, each of which fits in a long.
_DIGEST_SLICE_STARTS = (1, 16)


def row_digest(*columns: Column) -> Column:
    """Hash columns to 32 bytes, including their lengths to disambiguate boundaries and nulls."""
    return F.unhex(_hex_digest(columns))


def group_digest(*columns: Column) -> Column:
    """Aggregate a group's rows, including duplicates, into an order-independent digest."""
    slices = (
        F.conv(F.substring(_hex_digest(columns), start, 15), 16, 10)
        for start in _DIGEST_SLICE_STARTS
    )
    sums = (
        F.sum(digest_slice.cast("long").cast("decimal(28)")) for digest_slice in slices
    )
    return F.substring(F.sha2(F.concat_ws(",", *sums), 256), 1, 32)


def _hex_digest(columns: tuple[Column, ...]) -> Column:
    string_columns = [column.cast("string") for column in columns]
    lengths = [
        F.coalesce(F.octet_length(column), F.lit(-1)) for column in string_columns
    ]
    return F.sha2(F.concat_ws(",", *lengths, *string_columns), 256)
