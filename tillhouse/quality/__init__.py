"""Data quality: warehouse checks, violation reports, load audits and quarantine."""
