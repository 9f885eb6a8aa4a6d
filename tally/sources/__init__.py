"""Readers and writers: Parquet tables, text lines, key/value text, routed
folders and SQL tables over JDBC."""
