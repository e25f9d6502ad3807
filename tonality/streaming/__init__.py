"""Structured Streaming jobs: labelled-review ingestion with a quarantine, and incoming-review
scoring. Both keep one row per message id across redeliveries and restarts."""
