"""Triggered streaming jobs: each run processes the available change files, then stops."""
