"""Tests for license template matching against equivalent regexes and sample notices."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import made_up
from tillhouse.llm import queries
from tillhouse.llm.templates import MAX_REPLACED_WORDS, WordAutomaton, split_words

# The copyright holder is fictional.
BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
 * permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions
 * and the following disclaimer. 2. Redistributions in binary form must reproduce the above
 * copyright notice, this list of conditions and the following disclaimer in the documentation
 * and/or other materials provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY ACME WIDGETS LTD "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
 * PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_THIRD_CLAUSE = """Neither the name of Acme nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
LICENSE_BY_NOTICE = {
    BSD_TEMPLATE.format(""): "bsd-2-clause",
    BSD_TEMPLATE.format(BSD_THIRD_CLAUSE): "bsd-3-clause",
    BSD_TEMPLATE.format("").replace("permitted", "not permitted"): "",
    BSD_TEMPLATE.format("Commercial use is forbidden."): "",
    "Released under the MIT License.": "mit",
    "I have a license from MIT.": "",
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under the Apache License, Version 1.1.": "",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "distributed under the terms of the GNU Lesser General Public License": "gpl,lgpl",
}

# Generates template parts as (markup, equivalent regex over single-letter words) pairs.
TEMPLATE_PARTS_STRATEGY = st.recursive(
    st.sampled_from(
        [
            ("a", "a"),
            ("b", "b"),
            ('<<var;name="n";match="a b|c">>', "(?:ab|c)"),
            (
                '<<var;name="n";original="x";match=".+">>',
                f".{{0,{MAX_REPLACED_WORDS}}}",
            ),
        ]
    ),
    lambda parts: st.tuples(parts, parts).map(
        lambda pair: (
            f"<<beginOptional>>{pair[0][0]} {pair[1][0]}<<endOptional>>",
            f"(?:{pair[0][1]}{pair[1][1]})?",
        )
    ),
    max_leaves=3,
)


@given(
    st.lists(TEMPLATE_PARTS_STRATEGY, max_size=2),
    st.lists(TEMPLATE_PARTS_STRATEGY, max_size=2),
    st.text("abc", max_size=8),
)
def test_automaton_matches_equivalent_regex(prefix_parts, suffix_parts, letters):
    markup, pattern = zip(*prefix_parts, ("c", "c"), *suffix_parts)
    end_by_start = {}
    for end in range(len(letters) + 1):
        starts = [
            n for n in range(end) if re.fullmatch("".join(pattern), letters[n:end])
        ]
        end_by_start.update({start: end for start in starts[:1]})
    actual = WordAutomaton(" ".join(markup)).find(
        split_words(" ".join(letters).encode())
    )
    assert actual == [
        (start, end - start) for start, end in sorted(end_by_start.items())
    ]


@pytest.mark.parametrize(
    "markup",
    ["", "a <<beginOptional>> b", "a <<endOptional>>", "a <<b>>", '<<var;match=".+">>'],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        WordAutomaton(markup)


def test_license_label_requires_exact_mandatory_wording(spark, tmp_path):
    texts = [*LICENSE_BY_NOTICE, "all rights reserved and three more"]
    corpus_dir = made_up.write_corpus(tmp_path, documents=list(enumerate(texts)))
    rows = queries.license_findings(spark, corpus_dir).orderBy("doc_id").collect()
    assert [row["labels"] for row in rows] == [*LICENSE_BY_NOTICE.values(), "reserved"]
    assert [rows[n]["score"] for n in (0, 2, 8, -1)] == [1, 0, 1, 0.5]
