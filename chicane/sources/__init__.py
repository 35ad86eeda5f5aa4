"""Data sources and sinks: exports, the store, the timing API, databases, CSV files and topics."""
