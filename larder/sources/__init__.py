"""Readers for raw tables and landed deliveries, and writers for results."""
