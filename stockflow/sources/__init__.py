"""Table schemas and readers and writers for Parquet tables, delimited files and drop folders."""

from stockflow.sources.drop_folder import number_lines, read_delivery_files, split_lines, stream_delivery_files
from stockflow.sources.schemas import SCHEMAS
from stockflow.sources.tables import (
    load_tables,
    read_delimited,
    read_table,
    stream_table,
    table_path,
    write_delimited,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "load_tables",
    "number_lines",
    "split_lines",
    "read_delivery_files",
    "read_delimited",
    "read_table",
    "stream_delivery_files",
    "stream_table",
    "table_path",
    "write_delimited",
    "write_table",
]
