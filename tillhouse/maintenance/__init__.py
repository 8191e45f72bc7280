"""Table maintenance: repairs, rebuilds, schema evolution and file layout."""
