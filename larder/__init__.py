"""Demand forecasting and shelf-life-aware store replenishment on Apache Spark."""

from larder.settings import OrderPolicy, PolicyMode, Settings
from larder.storage.store import Store

__all__ = ["OrderPolicy", "PolicyMode", "Settings", "Store"]
