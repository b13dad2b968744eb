"""Inputs: text file scans, Parquet input tables and the catalog of keyed target tables."""
