"""Batch jobs over the stored tables: lap features, dashboard marts, race reports and quality checks."""
