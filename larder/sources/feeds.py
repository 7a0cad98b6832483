"""Extract records from the responses of the sales, inventory, products and losses feeds.

``responses`` arguments are the output of :func:`larder.sources.envelopes.parse_responses`.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import InputError
from larder.functions.headers import (
    first_non_null,
    find_column_positions,
    standard_names,
)
from larder.functions.json_values import (
    split_by_json_type,
    json_boolean,
    json_number,
    json_string,
    read_json,
)
from larder.functions.parsing import with_pushdown_barrier
from larder.operators.cleaning import parse_columns, union_inputs, coalesce_sku
from larder.operators.keyed import explode_array_chunks
from larder.schemas import INVENTORY, KINDS, LOSSES, PRODUCTS, SALES, InputKind
from larder.sources.envelopes import PRODUCT_ENVELOPE

FEED_COLUMNS = {
    SALES: ("date", "product_id", "sku", "name", "category", "quantity", "amount"),
    INVENTORY: ("date", "warehouse_id", "product_id", "sku", "name", "quantity"),
    LOSSES: ("date", "product_id", "sku", "quantity", "amount", "reason"),
}

# Maps each product attribute to its key in the feed and its value parser.
_ATTRIBUTES = {
    "expiration_days": ("ExpirationDays", json_number),
    "days_count": ("DaysCount", json_number),
    "min_stock_level": ("MinStockLevel", json_number),
    "product_group": ("ProductGroup", json_string),
    "unit_of_measure": ("UnitOfMeasure", json_string),
    "need_fridge": ("Needfridge", json_boolean),
    "need_freezer": ("Needfreezer", json_boolean),
}

# The attributes that become standard columns of the cleaned products.
_STANDARD_ATTRIBUTES = ("ExpirationDays", "ProductGroup")

_OBJECT_TYPE = "map<string, variant>"
_LINEAGE_COLUMNS = ("response_id", "position", "load_id")


@dataclass(frozen=True)
class Period:
    """An inclusive date range for sales. Inventory and losses use only the ``end`` date."""

    start: datetime.date
    end: datetime.date

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise InputError("reading the feeds needs both a start and an end date")
        if self.start > self.end:
            raise InputError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def takes(self, kind: Column, date: Column) -> Column:
        """Return whether a record falls in the period. Products have no date and always match."""
        first_day = F.when(kind == SALES.name, self.start).otherwise(self.end)
        is_in_range = F.coalesce(date.between(first_day, self.end), F.lit(False))
        return (kind == PRODUCTS.name) | is_in_range


DEFAULT_PERIOD = Period(datetime.date(2024, 1, 1), datetime.date(2024, 12, 31))


def explode_entries(responses: DataFrame) -> DataFrame:
    """Explode the responses into one row per ``entry``, with its ``position``."""
    chunks = explode_array_chunks(responses, "response_id", "entries")
    return _explode_with_position(chunks, "entries", "entry")


def _explode_with_position(pieces: DataFrame, array: str, element: str) -> DataFrame:
    rows = pieces.select(
        *pieces.drop(array).columns, F.posexplode(array).alias("at", element)
    )
    position = F.col("first_position") + F.col("at")
    return rows.withColumn("position", position).drop("first_position", "at")


def _extract_object_entries(responses: DataFrame) -> DataFrame:
    """Return the entries from :func:`explode_entries` that are JSON objects, cast to maps."""
    as_map = with_pushdown_barrier(F.col("entry").try_cast(_OBJECT_TYPE))
    return (
        explode_entries(responses)
        .withColumn("entry", as_map)
        .filter(F.col("entry").isNotNull())
    )


def unwrap_envelopes(responses: DataFrame) -> DataFrame:
    """Return one row of JSON text per object in the valid responses, regardless of envelope."""
    return _extract_object_entries(responses).select(
        *_LINEAGE_COLUMNS,
        "feed",
        "envelope",
        F.size("entry").alias("field_count"),
        F.to_json("entry").alias("record"),
    )


def scan_feed(responses: DataFrame, kind: InputKind, period: Period) -> DataFrame:
    """Return the period's cleaned sales, inventory or losses rows, deduplicated per load."""
    records = _parse_feed_records(responses, kind).filter(
        period.takes(F.lit(kind.name), F.col("date"))
    )
    return records.select("load_id", *FEED_COLUMNS[kind]).distinct()


def _parse_feed_records(responses: DataFrame, kind: InputKind) -> DataFrame:
    columns = FEED_COLUMNS[kind]
    keys = F.col("keys")
    names = F.col("names")
    record = F.col("record")
    layout = F.struct(
        *(find_column_positions(name, names, keys).alias(name) for name in columns)
    )
    all_keys = F.flatten(F.array_compact(F.transform("records", F.map_keys)))
    records = (
        explode_array_chunks(
            responses.filter(F.col("kind") == kind.name), "response_id", "entries"
        )
        .withColumn(
            "records",
            F.transform("entries", lambda entry: entry.try_cast(_OBJECT_TYPE)),
        )
        .withColumn("keys", F.array_distinct(all_keys))
        .withColumn("names", standard_names(keys))
        .withColumns(
            {"layout": layout, "others": _map_extra_field_keys(names, keys, columns)}
        )
        .transform(_explode_with_position, "records", "record")
        .filter(record.isNotNull())
        .withColumn(
            "texts",
            F.transform_values(record, lambda _, value: value.try_cast("string")),
        )
    )
    values = {
        name: first_non_null(F.col("texts"), F.col("layout")[name]) for name in columns
    }
    has_product_id = F.arrays_overlap("layout.product_id", F.map_keys(record))
    values["product_id"] = F.when(has_product_id, values["product_id"]).otherwise(
        values["sku"]
    )
    values["other_fields"] = _serialize_extra_fields(record, F.col("others"))
    return coalesce_sku(
        parse_columns(records.withColumns(values).select(*_LINEAGE_COLUMNS, *values))
    )


def _map_extra_field_keys(
    names: Column, keys: Column, standard_columns: Sequence[str] = ()
) -> Column:
    """Pair each normalized name not in ``standard_columns`` with its raw ``keys``, in name order."""
    extra_names = F.sort_array(
        F.array_except(names, F.lit(list(standard_columns)).cast("array<string>"))
    )
    return F.transform(
        extra_names,
        lambda name: F.struct(
            name.alias("name"), find_column_positions(name, names, keys).alias("keys")
        ),
    )


def _serialize_extra_fields(record: Column, key_mappings: Column) -> Column:
    """Serialize a record's non-null values for :func:`_map_extra_field_keys` as a JSON object."""

    def extract_field(mapping: Column) -> Column:
        values = F.transform(mapping["keys"], lambda key: F.try_element_at(record, key))
        non_null_values = F.filter(
            values, lambda value: value.isNotNull() & ~F.is_variant_null(value)
        )
        return F.struct(mapping["name"], F.get(non_null_values, 0).alias("value"))

    fields = F.filter(
        F.transform(key_mappings, extract_field),
        lambda field: field["value"].isNotNull(),
    )
    return F.to_json(F.map_from_entries(fields))


def extract_product_attributes(responses: DataFrame) -> DataFrame:
    """Return one typed row per products feed item, with its attribute objects merged in order."""
    return _parse_products(responses).drop("attributes")


def _parse_products(responses: DataFrame) -> DataFrame:
    item = F.col("entry")
    attributes = F.col("attributes")
    is_product_list = (F.col("kind") == PRODUCTS.name) & (
        F.col("envelope") == PRODUCT_ENVELOPE
    )
    merged = _extract_object_entries(responses.filter(is_product_list)).withColumn(
        "attributes",
        _merge_maps(item["item_information"].try_cast(f"array<{_OBJECT_TYPE}>")),
    )
    return merged.select(
        *_LINEAGE_COLUMNS,
        json_string(item["item_code"]).alias("item_code"),
        json_string(item["item_name"]).alias("item_name"),
        *(
            parser(attributes[key]).alias(name)
            for name, (key, parser) in _ATTRIBUTES.items()
        ),
        F.size(attributes).alias("attribute_count"),
        attributes,
    )


def _merge_maps(maps: Column) -> Column:
    """Merge an array of maps into one, keeping the last value for each key."""

    def merge(acc: Column, updates: Column) -> Column:
        unchanged = F.map_filter(
            acc, lambda key, _: ~F.array_contains(F.map_keys(updates), key)
        )
        return F.map_concat(unchanged, updates)

    empty_map = F.create_map().cast("map<string, variant>")
    return F.coalesce(F.aggregate(F.array_compact(maps), empty_map, merge), empty_map)


def extract_period_records(responses: DataFrame, period: Period) -> DataFrame:
    """Filter :func:`extract_all_records` to the period and drop the response ID and position."""
    records = extract_all_records(responses).drop("response_id", "position")
    return records.filter(period.takes(F.col("kind"), F.col("date")))


def extract_all_records(responses: DataFrame) -> DataFrame:
    """Return the cleaned records of all four feeds, without date filtering or deduplication.

    They have ``response_id``, ``position``, ``load_id``, ``kind``, the standard columns, and their
    ``other_fields`` as JSON.
    """
    tables = {kind: _parse_feed_records(responses, kind) for kind in FEED_COLUMNS}
    keys = F.array_except(F.map_keys("attributes"), F.lit(list(_STANDARD_ATTRIBUTES)))
    products = _parse_products(responses).withColumns(
        {"keys": keys, "names": standard_names(keys)}
    )
    key_mappings = _map_extra_field_keys(F.col("names"), F.col("keys"))
    tables[PRODUCTS] = products.select(
        *_LINEAGE_COLUMNS,
        F.col("item_code").alias("product_id"),
        F.col("item_code").alias("sku"),
        F.col("item_name").alias("name"),
        F.col("product_group").alias("category"),
        "expiration_days",
        _serialize_extra_fields(F.col("attributes"), key_mappings).alias(
            "other_fields"
        ),
    )
    return union_inputs(tables, [*_LINEAGE_COLUMNS, "other_fields"])


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_period_records` on all columns except ``other_fields``.

    ``other_fields`` becomes an array of the distinct JSON objects, so that no value is lost.
    """
    grouped = records.groupBy(records.drop("other_fields").columns)
    return grouped.agg(
        F.sort_array(F.collect_set("other_fields")).alias("other_fields")
    )


def build_feed_rows(responses: DataFrame, period: Period) -> DataFrame:
    """Extract the period's records from all four feeds and apply :func:`deduplicate_records`."""
    return deduplicate_records(extract_period_records(responses, period))


def explode_other_fields(rows: DataFrame) -> DataFrame:
    """Explode ``other_fields`` into distinct field values, with one column per JSON type."""
    keys = ["load_id", "kind", "date", "sku"]
    objects = rows.select(*keys, F.explode("other_fields").alias("object"))
    fields = objects.select(
        *keys,
        F.explode(read_json(F.col("object"), _OBJECT_TYPE)).alias("field", "value"),
    )
    return fields.select(*keys, "field", *split_by_json_type(F.col("value"))).distinct()


def compute_load_status(outcomes: DataFrame) -> DataFrame:
    """Aggregate responses' ``feed`` and ``failure`` into a ``complete`` flag and reason per load.

    A load is complete once each of the four feeds has a valid response, even one without records.
    """
    is_valid = F.col("failure").isNull()

    def describe_feed_failure(kind: InputKind) -> Column:
        matches_feed = F.col("feed") == kind.name
        cause = F.coalesce(
            F.min(F.when(matches_feed, F.col("failure"))), F.lit("no reply")
        )
        return F.when(
            ~F.bool_or(matches_feed & is_valid),
            F.concat(F.lit(f"{kind.name}: "), cause),
        )

    status = outcomes.groupBy("load_id").agg(
        F.count("*").alias("responses"),
        F.count("failure").alias("failed_responses"),
        F.nullif(
            F.concat_ws("; ", *map(describe_feed_failure, KINDS)), F.lit("")
        ).alias("feed_failure"),
    )
    return status.withColumn("complete", F.col("feed_failure").isNull())
