"""Readers and writers for Parquet tables, uploaded CSV files, price payloads and recorded feeds."""
