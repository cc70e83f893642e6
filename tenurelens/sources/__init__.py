"""Reading and storing tables: Parquet folders, catalog tables, delimited text, raw exports."""
