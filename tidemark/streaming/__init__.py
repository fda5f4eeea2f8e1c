"""Incremental jobs on Structured Streaming: keyed upserts, deduplicated
ingestion with a quarantine, and late-row tolerant per-day state."""
