"""Incremental bronze ingest, incremental history and the medallion flow."""
