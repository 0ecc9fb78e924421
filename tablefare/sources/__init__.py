"""Sources and sinks: raw exports, Parquet layers, CSV exports, landed API responses."""

from tablefare.sources.layers import read_layer, write_layer
from tablefare.sources.raw import bind_by_name, read_raw_table, scan_raw_csv, write_csv
from tablefare.sources.workspace import fresh_dir, work_root

__all__ = [
    "bind_by_name",
    "fresh_dir",
    "read_layer",
    "read_raw_table",
    "scan_raw_csv",
    "work_root",
    "write_csv",
    "write_layer",
]
