"""Readers for the raw inputs: Parquet extracts, relational databases and Excel workbooks."""
