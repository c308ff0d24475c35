"""Readers and writers: landing text files, Parquet layers, catalog tables and CSV exports."""
