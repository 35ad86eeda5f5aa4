"""Ingestion from the timing API and exports into the store, and profiling of API responses."""
