"""Batch jobs that read and write a workspace: ingestion, collection, parsing and maintenance."""
