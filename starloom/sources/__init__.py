"""Raw source tables: declared schemas, checked reads and current-version reduction."""

from starloom.sources.raw import RAW_SCHEMAS, RAW_TABLES, load_raw_sources, read_raw
from starloom.sources.current import current_lines, current_orders, latest_per_key

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "load_raw_sources", "read_raw",
           "current_lines", "current_orders", "latest_per_key"]
