"""Ingestion jobs that load, merge, clean and validate the sources before reporting."""
