"""Detect license texts and notices in documents in a single scan, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    greatest,
    lit,
    sort_array,
    struct,
)

from tillhouse.llm.batches import map_values
from tillhouse.llm.license_texts import LICENSE_TEMPLATES
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.templates import WordAutomaton, split_words

_MATCH_SCHEMA = "struct<start:long,length:long,label:string,template:int>"


def scan_licenses(
    text: Column | str, templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
) -> Column:
    """Match the full text against (label, markup) templates.

    Returns a struct of ``n_words`` and ``matches``. Each match has a ``start`` and ``length`` in
    words, a ``label`` and a ``template`` index. Matches are sorted by these fields and may overlap.
    Null is treated as empty text and has no matches. See :mod:`tillhouse.llm.templates` for the
    markup syntax.
    """
    automata = [(label, WordAutomaton(markup)) for label, markup in templates]
    mandatory_words = frozenset().union(
        *(automaton.mandatory for _, automaton in automata)
    )

    def scan_text(utf8: bytes) -> tuple[int, list[tuple]]:
        words = split_words(utf8)
        present_words = mandatory_words.intersection(words)
        return len(words), sorted(
            (start, length, label, template_index)
            for template_index, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= present_words
            for start, length in automaton.find(words)
        )

    utf8 = text_or_empty(text).cast("binary")
    return map_values(
        scan_text, utf8, f"struct<n_words:long,matches:array<{_MATCH_SCHEMA}>>"
    )


def get_distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of ``matches``."""
    return sort_array(array_distinct(matches["label"]))


def compute_match_coverage(scan_result: Column) -> Column:
    """Return the fraction of a text's words covered by any match, or 0 if it has no words."""

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        newly_covered = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    covered = aggregate(
        scan_result["matches"],
        struct(zero.alias("words"), zero.alias("end")),
        add_match,
    )
    return covered["words"] / greatest(scan_result["n_words"], lit(1))
