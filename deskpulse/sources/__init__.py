"""Readers of landed inputs, feed landing and the warehouse's stored tables."""
