"""Batch jobs that ingest delivered files and write indexes, match runs and reports."""
