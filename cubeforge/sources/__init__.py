"""Reading the source tables of the sales cube and the object catalog."""

from cubeforge.sources.tables import SCHEMAS, load_table, validate_schema

__all__ = ["SCHEMAS", "load_table", "validate_schema"]
