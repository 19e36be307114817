"""Streaming versions of the loads and reports, built on Structured Streaming."""
