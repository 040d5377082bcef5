"""Readers and writers for directory trees of Parquet, HDF5, CSV and text files, and for tables that support upserts."""
