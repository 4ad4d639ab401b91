"""Readers and writers: input tables, listing CSV, page captures, state tables and published copies."""
