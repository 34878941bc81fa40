"""Structured Streaming jobs: continuous meal totals and request metering."""
