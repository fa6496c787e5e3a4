"""Readers and writers for EDF recordings, CSV interchange files and Parquet tables."""
