"""Readers and writers for tables with declared schemas, CSV files, job run directories, and upsertable tables."""
