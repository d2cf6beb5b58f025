"""Ingest, clean, store, validate and report on daily weather for any number of locations with Spark."""

__version__ = "0.1.0"
