"""Metrics for evaluating forecasts and ordering policies."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def wape(actual: Column, predicted: Column) -> Column:
    """Return total absolute error divided by total absolute demand, or null if demand is zero."""
    return F.try_divide(F.sum(F.abs(predicted - actual)), F.sum(F.abs(actual)))


def bias(actual: Column, predicted: Column) -> Column:
    """Return total error divided by total absolute demand; positive means over-forecasting."""
    return F.try_divide(F.sum(predicted - actual), F.sum(F.abs(actual)))


def service_level(lost_sales: Column, demand: Column) -> Column:
    """Return the fraction of demand fulfilled (fill rate), or 1 if demand is not positive."""
    return F.when(demand > 0, 1 - lost_sales / demand).otherwise(1.0)


def waste_rate(waste: Column, demand: Column) -> Column:
    """Return wasted units per unit of demand, or null if demand is not positive."""
    return F.when(demand > 0, waste / demand)


def inventory_turnover(sales: Column, average_stock: Column) -> Column:
    """Return sales divided by average stock, or 0 if there is no stock."""
    return F.coalesce(F.try_divide(sales, average_stock), F.lit(0.0))
