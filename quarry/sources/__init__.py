"""Table access, declared schemas and file round trips."""

from quarry.sources.tables import read_table

__all__ = ["read_table"]
