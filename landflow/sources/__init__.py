"""Readers of the raw inputs and the versioned table store."""

from landflow.sources.coverage import collapse_coverage, filter_scope, stage_coverage, unpivot_years
from landflow.sources.population import population_data_rows, stage_population
from landflow.sources.raw import RAW_TABLES, RawTables, read_raw, read_table, scope_rows
from landflow.sources.store import TableStore, work_dir
from landflow.sources.workbooks import population_sheet_from_workbooks, positional_columns, scan_workbooks
from landflow.sources.transitions import (
    export_files,
    lines_from_files,
    missing_sources,
    parse_flow_lines,
    path_columns,
    read_export_tree,
    stage_transitions,
)

__all__ = [
    "RAW_TABLES",
    "RawTables",
    "TableStore",
    "collapse_coverage",
    "export_files",
    "filter_scope",
    "lines_from_files",
    "missing_sources",
    "parse_flow_lines",
    "path_columns",
    "population_sheet_from_workbooks",
    "positional_columns",
    "scan_workbooks",
    "population_data_rows",
    "read_export_tree",
    "read_raw",
    "read_table",
    "scope_rows",
    "stage_coverage",
    "stage_population",
    "stage_transitions",
    "unpivot_years",
    "work_dir",
]
