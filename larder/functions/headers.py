"""Normalize English, German and Russian column headers to standard names."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aliases that suppliers use for each standard column.
COLUMN_ALIASES = {
    "date": ("datum", "dat", "дата", "data", "период", "period"),
    "product_id": (
        "produkt_id",
        "artikelnummer",
        "art_id",
        "artikel",
        "artnr",
        "код",
        "code",
        "item_code",
        "item_id",
    ),
    "name": ("produktname", "название", "номенклатура", "item_name"),
    "quantity": ("menge", "qty", "количество", "balance", "loss"),
    "amount": ("betrag", "sum", "сумма", "revenue", "totalloss"),
    "category": ("kategorie", "категория", "группа", "product_group"),
    "reason": ("grund", "причина"),
    "warehouse_id": ("lager_id",),
    "expiration_days": ("expirationdays",),
}
ALIAS_TO_STANDARD_NAME = {
    alias: name for name, aliases in COLUMN_ALIASES.items() for alias in aliases
}

# Accepted names for the date and demand columns of a user-supplied demand history.
SERIES_DATE_NAMES = ("date", "day", "period")
SERIES_DEMAND_NAMES = ("demand", "quantity", "qty")


def standard_name(header: str) -> str:
    """Trim and lowercase a header, replace spaces with underscores and resolve aliases."""
    normalized = header.strip().lower().replace(" ", "_")
    return ALIAS_TO_STANDARD_NAME.get(normalized, normalized)


def standard_names(headers: Column) -> Column:
    """Apply the :func:`standard_name` normalization to an array column of headers."""
    aliases = F.from_json(
        F.lit(json.dumps(ALIAS_TO_STANDARD_NAME)), "map<string, string>"
    )

    def normalize(header: Column) -> Column:
        return F.translate(
            F.lower(F.regexp_replace(header, r"(?U)^\s+|\s+\z", "")), " ", "_"
        )

    return F.transform(
        F.transform(headers, normalize), lambda name: F.coalesce(aliases[name], name)
    )


def find_column_positions(
    name: Column | str, headers: Column, positions: Column
) -> Column:
    """Return the ``positions`` (map keys or array indices) whose entry in ``headers`` is ``name``.

    This resolves a header once per file, so only :func:`first_non_null` runs per record.
    """
    matches = F.zip_with(
        headers, positions, lambda header, pos: F.when(header == name, pos)
    )
    return F.array_compact(matches)


def first_non_null(record: Column, positions: Column) -> Column:
    """Return the first non-null string at the given ``positions`` of a map or array record."""
    return F.aggregate(
        positions,
        F.lit(None).cast("string"),
        lambda acc, pos: F.coalesce(acc, F.try_element_at(record, pos)),
    )
