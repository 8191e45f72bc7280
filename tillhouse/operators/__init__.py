"""Table-agnostic DataFrame operators, parameterized by key and timestamp columns."""
