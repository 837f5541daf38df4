"""Readers for Parquet tables, CSV files and workbooks. File cells are strings unless the caller requests types."""
