"""Structured Streaming jobs that incrementally update demand, stock and orders as data arrives."""
