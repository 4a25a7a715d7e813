"""Structured Streaming jobs: topic to log, incremental metric refresh, live monitors."""
