"""Structured Streaming jobs for the live position and telemetry topics and for incoming laps."""
