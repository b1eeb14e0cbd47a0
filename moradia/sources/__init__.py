"""Reading and writing portfolio tables (Parquet and CSV)."""

from moradia.sources.csv import header_listing, normalize_header, normalize_headers, read_csv_table, write_csv_table
from moradia.sources.tables import Portfolio, load_portfolio, read_table, table_path, write_table

__all__ = [
    "Portfolio",
    "header_listing",
    "load_portfolio",
    "normalize_header",
    "normalize_headers",
    "read_csv_table",
    "read_table",
    "table_path",
    "write_csv_table",
    "write_table",
]
