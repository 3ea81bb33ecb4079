"""Readers and writers: extract text, record layouts and the import's tables."""

from billweave.sources.extract import EXTRACT_LINES_SCHEMA, read_extract_lines, read_text_extract
from billweave.sources.layout import RAW_LAYOUT_SCHEMA, read_layout
from billweave.sources.tables import (
    SCHEMAS,
    conform,
    materialize,
    path_exists,
    read_table,
    table_path,
)
from billweave.sources.tableset import TableSet

__all__ = [
    "EXTRACT_LINES_SCHEMA",
    "RAW_LAYOUT_SCHEMA",
    "SCHEMAS",
    "TableSet",
    "conform",
    "materialize",
    "path_exists",
    "read_extract_lines",
    "read_layout",
    "read_table",
    "read_text_extract",
    "table_path",
]
