"""Readers: CSV and JSON landing zones, raw and catalog tables, external Parquet files and manifests."""
