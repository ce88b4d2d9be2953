"""Structured Streaming jobs: continuous landing, clean-table upserts and running SLA state."""
