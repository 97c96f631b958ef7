"""Readers at the input edge: Parquet tables, the Kafka topic and the HTTP API."""

from tidewater.sources.tables import read_table

__all__ = ["read_table"]
