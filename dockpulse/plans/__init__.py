"""Whole jobs that read and write tables: ingestion and the model build."""
