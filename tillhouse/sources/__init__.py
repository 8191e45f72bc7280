"""Readers and writers for change feeds, CSV exports, relational databases and stored tables."""
