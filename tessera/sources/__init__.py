"""Sources and sinks: raw tabs, CSV exports, the layered table store and JDBC."""

from tessera.sources.tabs import bind_by_name, normalize_headers, read_sheet_export, read_tab, read_tabs
from tessera.sources.store import Warehouse, shared_root

__all__ = [
    "Warehouse",
    "bind_by_name",
    "normalize_headers",
    "read_sheet_export",
    "read_tab",
    "read_tabs",
    "shared_root",
]
