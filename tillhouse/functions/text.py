"""String normalisation for comparing manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim


def normalise_text(text_col: str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty."""
    return nullif(translate(trim(text_col), ascii_uppercase, ascii_lowercase), lit(""))


def extract_digits(text_col: str) -> Column:
    """Extract the ASCII digits from a string, returning null if there are none."""
    return nullif(regexp_replace(text_col, "[^0-9]+", ""), lit(""))
