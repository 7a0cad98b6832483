"""Clean raw data: normalize column names, cast types, coalesce SKU columns and deduplicate."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions.headers import standard_name
from larder.functions.parsing import (
    with_pushdown_barrier,
    finite_or_null,
    parse_date,
    parse_number,
)
from larder.operators.keyed import union_all
from larder.schemas import COLUMN_TYPES, InputKind

logger = logging.getLogger(__name__)


def check_columns(raw_df: DataFrame, kind: InputKind) -> None:
    """Raise :class:`InputError` if a column required by ``kind`` is missing under every alias."""
    present = {standard_name(column) for column in raw_df.columns}
    missing = [
        " or ".join(group) for group in kind.required if present.isdisjoint(group)
    ]
    if missing:
        raise InputError(f"{kind.name} has no column for: {'; '.join(missing)}")


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Rename columns to their standard names, coalescing name collisions from left to right."""
    if raw_df.columns == list(dict.fromkeys(map(standard_name, raw_df.columns))):
        return raw_df
    positional_df = raw_df.toDF(
        *(f"_{position}" for position in range(len(raw_df.columns)))
    )
    sources = defaultdict(list)
    for header, source in zip(raw_df.columns, positional_df.columns, strict=True):
        sources[standard_name(header)].append(source)
    dtypes = dict(positional_df.dtypes)

    def merge_columns(names: list[str]) -> Column:
        if len(names) == 1:
            return F.col(names[0])
        if len({dtypes[name] for name in names}) == 1:
            return F.coalesce(*names)
        return F.coalesce(*(F.col(name).cast("string") for name in names))

    return positional_df.select(
        [merge_columns(names).alias(name) for name, names in sources.items()]
    )


def parse_columns(df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Cast standard columns to their types. Unparseable and non-finite values become null."""
    parsed = {}
    for name, source_type in df.dtypes:
        target_type = COLUMN_TYPES.get(name)
        if target_type == "double" and source_type == "string":
            parsed[name] = parse_number(F.col(name))
        elif target_type == "double":
            parsed[name] = finite_or_null(F.col(name).cast("double"))
        elif target_type == "date" and source_type != "date":
            parsed[name] = with_pushdown_barrier(
                parse_date(F.col(name).cast("string"), date_formats)
            )
        elif target_type == "string" and source_type != "string":
            parsed[name] = F.col(name).cast("string")
    return df.withColumns(parsed)


def coalesce_sku(df: DataFrame) -> DataFrame:
    """Fill a null ``sku`` from ``product_id``. If one column is missing, copy it from the other."""
    has_sku = "sku" in df.columns
    has_product_id = "product_id" in df.columns
    if has_sku and has_product_id:
        return df.withColumn("sku", F.coalesce("sku", "product_id"))
    if has_sku:
        return df.withColumn("product_id", F.col("sku"))
    if has_product_id:
        return df.withColumn("sku", F.col("product_id"))
    logger.warning("neither sku nor product_id is among the columns %s", df.columns)
    return df


def with_optional_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add any of the named standard columns that are missing, as typed nulls."""
    missing = [name for name in names if name not in df.columns]
    return df.withColumns(
        {name: F.lit(None).cast(COLUMN_TYPES[name]) for name in missing}
    )


def union_inputs(
    tables: Mapping[InputKind, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Union cleaned inputs into one table with ``keys``, ``kind`` and the standard columns."""
    return union_all(
        with_optional_columns(df, *COLUMN_TYPES).select(
            *keys, F.lit(kind.name).alias("kind"), *COLUMN_TYPES
        )
        for kind, df in tables.items()
    )


def standardize(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Apply row-level cleaning without a shuffle. Text and unknown columns keep their values."""
    return coalesce_sku(parse_columns(normalize_columns(raw_df), date_formats))


def drop_repeats(df: DataFrame, has_narrow_rows: bool = False) -> DataFrame:
    """Deduplicate standardized rows.

    Rows have no ID, so ``received_at`` is dropped and all other columns are compared. A redelivered
    row counts once, even if its date was formatted differently.

    Duplicates are rare, so map-side deduplication holds nearly the whole input split in memory,
    uncompressed. It is used only with ``has_narrow_rows``; otherwise rows are repartitioned first.
    """
    df = df.drop("received_at")
    columns = [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns]
    return (df if has_narrow_rows else df.repartition(*columns)).distinct()


def clean(raw_df: DataFrame) -> DataFrame:
    """Standardize and deduplicate raw rows."""
    return drop_repeats(standardize(raw_df))
