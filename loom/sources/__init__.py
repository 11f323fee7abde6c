"""Readers of the Parquet tables and delivered text lines, and text/Parquet sinks."""
