"""Outputs: single-file CSV, partitioned Parquet and JSON Lines, with exact read-back."""
