"""Data ingestion: initial CSV load, database extracts, bronze tables and freshness checks."""
