"""Readers and writers: Parquet tables, CSV result folders, the CRM feed and synthetic data."""
