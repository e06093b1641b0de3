"""Readers and writers: Parquet, CSV, text files, JDBC and catalog tables."""
