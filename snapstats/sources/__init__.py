"""Reading raw exports and publishing fleet-wide tables."""

from snapstats.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
