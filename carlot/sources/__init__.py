"""Readers and writers: Parquet table folders, the wide CSV file and staged
table CSVs, JSON-lines feeds, JDBC, and the manifest-published database."""
