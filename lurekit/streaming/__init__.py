"""Structured Streaming jobs: scoring, quarantine, preparation and running counts."""
