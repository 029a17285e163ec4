"""Readers and writers for CSV deliveries, Parquet tables, published results and scratch storage."""
