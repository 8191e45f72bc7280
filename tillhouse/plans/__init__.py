"""Warehouse table definitions, storage locations and refresh logic."""
