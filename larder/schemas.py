"""Key columns, column types and definitions of the four retail inputs."""

from collections.abc import Iterable
from dataclasses import dataclass

SERIES_KEYS = ["store_id", "sku"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "date"]
SKU_DAY_KEYS = ["sku", "date"]

# Default store ID for sales whose source has no store column.
ALL_STORES = "ALL"

# Every standard column of the retail inputs, with its type after cleaning.
COLUMN_TYPES = {
    "date": "date",
    "store_id": "string",
    "warehouse_id": "string",
    "product_id": "string",
    "sku": "string",
    "name": "string",
    "category": "string",
    "quantity": "double",
    "amount": "double",
    "reason": "string",
    "expiration_days": "double",
}


def build_ddl(columns: Iterable[str]) -> str:
    """Build a DDL schema string for the given standard columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class InputKind:
    """Definition of one kind of retail input.

    Attributes:
        name: Name of its feed, CSV file and cleaned table.
        raw_table: Name of the landing table for its raw rows.
        columns: The standard columns that it usually has.
        required: Required column groups. At least one column from each group must be present.
        measure: Its main numeric column.
    """

    name: str
    raw_table: str
    columns: tuple[str, ...]
    required: tuple[tuple[str, ...], ...]
    measure: str = "quantity"


_IDENTIFIER_COLUMNS = ("sku", "product_id")

SALES = InputKind(
    name="sales",
    raw_table="till_sales",
    columns=(
        "date",
        "store_id",
        "product_id",
        "sku",
        "name",
        "category",
        "quantity",
        "amount",
    ),
    required=(("date",), _IDENTIFIER_COLUMNS, ("quantity", "amount")),
)
INVENTORY = InputKind(
    name="inventory",
    raw_table="stock_balances",
    columns=("date", "warehouse_id", "product_id", "sku", "quantity"),
    required=(_IDENTIFIER_COLUMNS, ("quantity",)),
)
PRODUCTS = InputKind(
    name="products",
    raw_table="product_master",
    columns=("product_id", "sku", "name", "category", "expiration_days"),
    required=(_IDENTIFIER_COLUMNS,),
    measure="expiration_days",
)
LOSSES = InputKind(
    name="losses",
    raw_table="write_offs",
    columns=("date", "product_id", "sku", "quantity", "amount", "reason"),
    required=(_IDENTIFIER_COLUMNS, ("quantity",)),
)
KINDS = (SALES, INVENTORY, PRODUCTS, LOSSES)
