"""Readers and writers: declared-schema table scans, the Parquet landing
area and its history, and relational tables reached over JDBC."""
