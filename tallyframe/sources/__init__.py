"""Table sources: Parquet tables by name, validated CSV loads and ingest jobs."""

from tallyframe.sources.tables import read_table, unique_rows

__all__ = ["read_table", "unique_rows"]
