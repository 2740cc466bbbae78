"""Declared schemas, checked readers and table writers."""

from adplan.sources.readers import read_table, table_path
from adplan.sources.schemas import SCHEMAS
from adplan.sources.writers import write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table"]
