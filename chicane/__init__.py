"""Motor-racing timing analytics on Apache Spark: ingestion, lap features, data marts, ML models and streaming."""

__version__ = "0.1.0"
