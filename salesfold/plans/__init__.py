"""Whole jobs built from the operators: reports, stages, upserts and incremental runs."""
