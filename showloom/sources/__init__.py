"""Readers and writers: Parquet directories, CSV, documents, databases and the table store."""
