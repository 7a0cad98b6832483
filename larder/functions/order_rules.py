"""Compute order quantities from forecast demand, stock and shelf life."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.settings import OrderPolicy, PolicyMode

LIMIT_FIELDS = (
    "min_order_quantity",
    "max_order_quantity",
    "round_to_pallet",
    "pallet_size",
)

# Fraction of the shelf life within which stock is expected to sell. Unlisted modes have no cap.
_SHELF_LIFE_FRACTION = {PolicyMode.BALANCED: 1.0, PolicyMode.WASTE_FIRST: 0.5}


def policy_to_struct(policy: OrderPolicy) -> Column:
    """Convert a policy to a struct column, so one query can apply a different policy per row."""
    return build_policy_struct(
        F.lit(str(policy.mode)),
        *(F.lit(getattr(policy, name)) for name in LIMIT_FIELDS),
    )


def build_policy_struct(
    mode: Column,
    minimum: Column,
    maximum: Column,
    round_to_pallet: Column,
    pallet_size: Column,
) -> Column:
    """Build the same struct as :func:`policy_to_struct` from mode and ``LIMIT_FIELDS`` columns."""
    fractions = [
        F.when(mode == str(name), fraction)
        for name, fraction in _SHELF_LIFE_FRACTION.items()
    ]
    lot_size = F.when(round_to_pallet & (pallet_size > 0), pallet_size).otherwise(1)
    return F.struct(
        F.coalesce(*fractions).alias("selling_share"),
        minimum.cast("long").alias("minimum"),
        maximum.cast("long").alias("maximum"),
        lot_size.cast("long").alias("lot_size"),
    )


def raw_quantity(
    forecast: Column,
    stock: Column,
    shelf_life: Column,
    policy: Column,
    buffer: Column | float = 0.0,
) -> Column:
    """Return the shortfall against forecast plus buffer, capped at what can sell before expiry.

    A shelf life of 0 or less disables the cap. The result may be fractional and is never negative.
    """
    shelf_life_cap = F.when(
        shelf_life > 0, policy["selling_share"] * shelf_life * forecast - stock
    )
    return F.greatest(F.least(forecast + buffer - stock, shelf_life_cap), F.lit(0.0))


def clamp_to_limits(quantity: Column, policy: Column) -> Column:
    """Cap a quantity at the maximum, truncate it to whole units, then enforce the minimum."""
    return F.greatest(
        F.least(quantity, policy["maximum"]).cast("long"), policy["minimum"]
    )


def round_up_to_pallets(units: Column, policy: Column) -> Column:
    """Round units up to full pallets, even if the result exceeds the maximum."""
    return units + F.pmod(-units, policy["lot_size"])


def order_quantity(
    forecast: Column,
    stock: Column,
    shelf_life: Column,
    policy: Column,
    *,
    buffer: Column | float = 0.0,
    nearest: bool = False,
) -> Column:
    """Compute the order quantity for a policy struct from :func:`policy_to_struct`.

    The result is 0 if stock covers the forecast plus ``buffer``, and null if any of the three is
    null. Any shortfall triggers an order of at least the minimum. Fractional quantities are
    truncated, or rounded half to even if ``nearest`` is set.
    """
    quantity = raw_quantity(forecast, stock, shelf_life, policy, buffer)
    units = clamp_to_limits(F.rint(quantity) if nearest else quantity, policy)
    target = forecast + buffer
    return F.when(target > stock, round_up_to_pallets(units, policy)).when(
        target <= stock, 0
    )


def safety_stock(demand_std: Column, multiplier: float, days: float) -> Column:
    """Return ``multiplier`` standard deviations of total demand over ``days`` independent days."""
    return demand_std * (multiplier * math.sqrt(days))
