"""Parse landed CSV files, stored one file per row, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv_text import first_record, split_fields, split_records
from larder.functions.headers import (
    SERIES_DATE_NAMES,
    SERIES_DEMAND_NAMES,
    first_non_null,
    find_column_positions,
    standard_names,
)
from larder.functions.parsing import with_pushdown_barrier, parse_date, parse_number
from larder.operators.cleaning import parse_columns, coalesce_sku
from larder.operators.keyed import explode_array_chunks
from larder.schemas import COLUMN_TYPES, KINDS


def filter_input_files(exports: DataFrame) -> DataFrame:
    """Keep the files named exactly after one of the four inputs and add their ``kind``."""
    is_input = F.col("file_name").isin([f"{kind.name}.csv" for kind in KINDS])
    return exports.filter(is_input).withColumn(
        "kind", F.substring_index("file_name", ".", 1)
    )


def _split_header_and_records(files: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``header`` fields and the remaining ``records`` as text."""
    body = F.col("body")
    return (
        files.withColumn("header", with_pushdown_barrier(first_record(body)))
        .withColumn("header", split_fields(F.col("header")))
        .withColumn(
            "records", F.filter(split_records(body), lambda _, position: position > 0)
        )
        .drop("body")
    )


def extract_header_fields(exports: DataFrame) -> DataFrame:
    """Return every ``.csv`` file's header fields with their standard names and collision flags."""
    files = _split_header_and_records(
        exports.filter(F.col("file_name").endswith(".csv"))
    )
    fields = files.withColumn("names", standard_names(F.col("header"))).select(
        "file_id",
        "names",
        F.posexplode(F.arrays_zip("header", "names")).alias("position", "field"),
    )
    matching_names = F.filter("names", lambda name: name == F.col("field.names"))
    return fields.select(
        "file_id",
        "position",
        F.col("field.header").alias("raw_name"),
        F.col("field.names").alias("column_name"),
        (F.size(matching_names) > 1).alias("collides"),
    )


def parse_csv_records(exports: DataFrame) -> DataFrame:
    """Parse, clean and deduplicate each input file's records, counting occurrences in ``copies``.

    Besides ``file_id``, ``load_id``, ``kind`` and the standard columns, a record has:

    - ``extra``: a map of its unrecognized columns, keyed by name;
    - ``has_store`` and ``measure``: whether its file has a store column, and which measure column
      it has, with quantity taking precedence over amount;
    - ``rejected``: its raw text if it has more fields than the header, otherwise null.
    """
    names, fields = F.col("names"), F.col("fields")
    unquoted = split_fields(F.col("record"))
    records = (
        explode_array_chunks(
            _split_header_and_records(filter_input_files(exports)), "file_id", "records"
        )
        .withColumn("names", standard_names(F.col("header")))
        .withColumns(_infer_file_layout(names))
        .withColumn("record", F.explode("records"))
        .withColumn(
            "fields", F.transform(unquoted, lambda field: F.when(field != "", field))
        )
    )
    values = {
        name: first_non_null(fields, F.col("standard")[name]) for name in COLUMN_TYPES
    }
    values["extra"] = F.transform(
        "unknown",
        lambda column: F.struct(
            column["name"], first_non_null(fields, column["places"])
        ),
    )
    values["rejected"] = F.when(F.size(fields) > F.col("width"), F.col("record"))
    raw_records = records.withColumns(values).select(
        "file_id", "load_id", "kind", "has_store", "measure", *values
    )
    cleaned = coalesce_sku(parse_columns(raw_records))
    deduplicated = cleaned.groupBy(cleaned.columns).agg(F.count("*").alias("copies"))
    return deduplicated.withColumn("extra", F.map_from_entries("extra"))


def _infer_file_layout(names: Column) -> dict[str, Column]:
    """Infer a file's record layout from its standardized header names."""

    def find_positions(name: Column | str) -> Column:
        return find_column_positions(
            name, names, F.sequence(F.lit(1), F.array_size(names))
        )

    def has_column(name: str) -> Column:
        return F.array_contains(names, name)

    standard_positions = {name: find_positions(name) for name in COLUMN_TYPES}
    standard_positions["product_id"] = find_positions(
        F.when(has_column("product_id"), "product_id").otherwise("sku")
    )
    return {
        "width": F.array_size(names),
        "standard": F.struct(
            *(positions.alias(name) for name, positions in standard_positions.items())
        ),
        "unknown": F.transform(
            F.array_except(names, F.lit(list(COLUMN_TYPES))),
            lambda name: F.struct(
                name.alias("name"), find_positions(name).alias("places")
            ),
        ),
        "has_store": has_column("store_id"),
        "measure": F.when(has_column("quantity"), "quantity").when(
            has_column("amount"), "amount"
        ),
    }


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Keep the rows of :func:`parse_csv_records` that have no more fields than their header."""
    return records.filter(F.col("rejected").isNull()).drop("rejected")


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the rows of :func:`parse_csv_records` with too many fields, and their source file."""
    rejected = records.filter(F.col("rejected").isNotNull()).withColumnRenamed(
        "rejected", "record"
    )
    return rejected.select("file_id", "load_id", "kind", "record", "copies")


def record_counts(records: DataFrame) -> DataFrame:
    """Count the accepted, duplicate and rejected records of :func:`parse_csv_records` per kind."""
    is_accepted = F.col("rejected").isNull()
    copies = F.col("copies")
    return records.groupBy("kind").agg(
        F.count_if(is_accepted).alias("rows"),
        F.sum(F.when(is_accepted, copies - 1).otherwise(0)).alias("duplicates"),
        F.sum(F.when(is_accepted, 0).otherwise(copies)).alias("rejected"),
    )


def parse_demand_series(exports: DataFrame) -> DataFrame:
    """Parse ``series_*.csv`` files into dated demand, skipping records wider than their header.

    Date and demand each come from the leftmost column with a known alias, falling back to the first
    and second column respectively. Nulls and duplicates are kept; ``position`` gives the file order.
    """
    file_name = F.col("file_name")
    header_width = F.array_size("header")

    def find_position(aliases: Sequence[str], default: int) -> Column:
        matches_alias = F.transform(
            "header", lambda header: F.lower(header).isin(*aliases)
        )
        position = F.nullif(F.array_position(matches_alias, True), F.lit(0))
        return F.coalesce(position, F.lit(default)).cast("int")

    files = _split_header_and_records(
        exports.filter(file_name.startswith("series_") & file_name.endswith(".csv"))
    ).withColumns(
        {
            "date_at": find_position(SERIES_DATE_NAMES, 1),
            "demand_at": find_position(SERIES_DEMAND_NAMES, 2),
        }
    )
    valid_records = F.filter(
        F.transform("records", split_fields),
        lambda fields: F.size(fields) <= header_width,
    )
    demand_records = F.when(F.col("demand_at") <= header_width, valid_records)
    return files.select(
        "*", F.posexplode(demand_records).alias("position", "fields")
    ).select(
        "file_id",
        "position",
        "load_id",
        parse_date(F.try_element_at("fields", "date_at")).alias("date"),
        parse_number(F.try_element_at("fields", "demand_at")).alias("demand"),
    )
