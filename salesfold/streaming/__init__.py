"""Structured Streaming forms of the report: running totals and a quarantine."""
