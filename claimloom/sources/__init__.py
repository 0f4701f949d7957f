"""Readers and writers for Parquet tables, CSV deliveries and exports, databases and the audit log."""
