"""Table sources and sinks: Parquet deliveries and CSV exports."""

from vaglio.sources.tables import NA_TOKENS, null_na_tokens, read_table
from vaglio.sources.csv import read_csv, write_csv, csv_ready

__all__ = ["NA_TOKENS", "null_na_tokens", "read_table", "read_csv", "write_csv", "csv_ready"]
