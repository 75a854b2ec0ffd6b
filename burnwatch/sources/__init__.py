"""Readers: stored tables, survey CSV exports, object listings and JSON lines."""
