"""Structured Streaming versions of the report: state kept current as bars or objects arrive."""
