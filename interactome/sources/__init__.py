"""Where data comes from and goes to: Parquet tables, tab-separated files, text sinks."""

from interactome.sources.sinks import write_lines, write_table
from interactome.sources.tables import (
    REPORT_COLUMNS,
    clean_report,
    load_table,
    scratch_path,
)

__all__ = ["REPORT_COLUMNS", "clean_report", "load_table", "scratch_path", "write_lines", "write_table"]
