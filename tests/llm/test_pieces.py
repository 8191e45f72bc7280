"""Tests for the subword encoder: parity with brute force and SentencePiece, and round trips."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import made_up
from tests.support import bag, create_stored_df
from tillhouse.llm import pieces, queries

# Appending these bytes to a serialized model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(spark, model_file) -> pieces.Vocabulary:
    return pieces.Vocabulary.read(spark, str(model_file))


def make_small_vocabulary(
    scores: dict[str, float], merges: bool = False
) -> pieces.Vocabulary:
    entries = {
        piece: (256 + n, score) for n, (piece, score) in enumerate(scores.items())
    }
    surfaces = [bytes([byte]) for byte in range(256)] + [
        piece.encode() for piece in scores
    ]
    return pieces.Vocabulary(entries, tuple(range(256)), tuple(surfaces), merges)


@given(
    st.dictionaries(
        st.text("ab ", min_size=1, max_size=4), st.integers(-9, -1), min_size=1
    ),
    st.text("ab c", max_size=9),
)
def test_automaton_finds_highest_scoring_segmentation(scores, text):
    vocabulary = make_small_vocabulary(scores)
    automaton = pieces.PieceAutomaton(vocabulary)

    def compute_best_score(suffix: str) -> float:
        candidates = [
            (len(piece), score)
            for piece, score in scores.items()
            if suffix.startswith(piece)
        ]
        candidates.append((1, automaton.fallback_score))
        return (
            max(
                score + compute_best_score(suffix[length:])
                for length, score in candidates
            )
            if suffix
            else 0
        )

    token_ids = automaton.segment(text)
    assert b"".join(vocabulary.surfaces[n] for n in token_ids).decode() == text
    score_by_id = dict(vocabulary.pieces.values())
    assert sum(
        score_by_id.get(n, automaton.fallback_score) for n in token_ids
    ) == compute_best_score(text)


@settings(max_examples=1_000, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-6, -1)),
    st.text("ab", max_size=12) | st.text("abc", max_size=12),
)
def test_segmentation_matches_naive_bpe(ranks, text):
    tokens = list(text)
    while merge_positions := [
        i for i in range(len(tokens) - 1) if tokens[i] + tokens[i + 1] in ranks
    ]:
        best_pos = max(merge_positions, key=lambda i: ranks[tokens[i] + tokens[i + 1]])
        tokens[best_pos : best_pos + 2] = [tokens[best_pos] + tokens[best_pos + 1]]
    vocabulary = make_small_vocabulary({**ranks, "a": -7, "b": -8}, merges=True)
    token_ids = pieces.PieceAutomaton(vocabulary).segment(text)
    assert [vocabulary.surfaces[n].decode() for n in token_ids] == tokens


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("a\xe9\u4e2d ", min_size=2, max_size=3), st.integers(-6, -1)
    ),
    st.lists(st.none() | st.text("a\xe9\u4e2d \n\0", max_size=12), max_size=5),
    st.booleans(),
)
def test_run_encoder_matches_whole_text_segmentation(scores, texts, merges):
    vocabulary = make_small_vocabulary(
        {**scores, "a": -7, "\xe9": -8, "\u4e2d": -9, " ": -9}, merges
    )
    automaton = pieces.PieceAutomaton(vocabulary)
    actual = pieces._RunEncoder(vocabulary).encode(pa.array(texts, pa.binary()))
    assert actual.to_pylist() == [
        None if t is None else automaton.segment(t) for t in texts
    ]


def test_segmentation_score_matches_sentencepiece_unigram(model_file, vocabulary):
    model = sentencepiece.SentencePieceProcessor(
        model_proto=model_file.read_bytes() + UNIGRAM_MODEL_TYPE_BYTES
    )
    raw_entries = {
        piece: (n, model.get_score(n)) for piece, (n, _) in vocabulary.pieces.items()
    }
    automaton = pieces.PieceAutomaton(
        pieces.Vocabulary(raw_entries, vocabulary.byte_ids, ())
    )
    text = made_up.prose(Random(1), 300) + " tokenization is international"
    actual_ids = automaton.segment(f" {text}")
    reference_ids = model.encode(text)
    assert sum(map(model.get_score, actual_ids)) == sum(
        map(model.get_score, reference_ids)
    )


def test_token_ids_match_sentencepiece_on_sample(
    spark, larger_sample, model_file, vocabulary
):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    docs = queries.read_table(spark, larger_sample, "documents")
    texts, token_ids = zip(
        *docs.select("text", pieces.encode("text", vocabulary)).collect()
    )
    assert model.decode(list(token_ids)) == list(texts)
    assert model.encode(list(texts)) == list(token_ids)
    automaton = pieces.PieceAutomaton(vocabulary)
    assert [automaton.segment(f" {text}") for text in texts[:20]] == list(
        token_ids[:20]
    )


def test_token_ids_match_sentencepiece_on_edge_cases(spark, model_file, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = [
        text for _, text, *_ in made_up.make_edge_case_tables()["documents"] if text
    ]
    texts = [text.replace("\u2581", "") for text in texts]
    texts += [
        f"{char * run_length}x{char * run_length}"
        for char in " =-a\n"
        for run_length in range(1, 40)
    ]
    texts += ["<s> </s> <unk> <0x41>", "=" * 50_000]
    docs = create_stored_df(spark, "text string", zip(texts))
    encoded_df = docs.select("text", pieces.encode("text", vocabulary))
    assert dict(encoded_df.collect()) == {text: model.encode(text) for text in texts}


def test_edge_case_texts_round_trip(spark, awkward):
    rows = queries.document_tokens(spark, awkward).orderBy("doc_id").collect()
    assert all(row["round_trip"] for row in rows)
    assert [row[1:3] for row in rows[:2]] == [(None, None), ([], 0)]


def test_all_sample_texts_round_trip(spark, larger_sample):
    assert bag(queries.document_tokens(spark, larger_sample), "round_trip") == {
        (True,): 1_000
    }


def test_pieces_can_span_word_boundaries(spark):
    vocabulary = make_small_vocabulary({" a": -1, " b": -1, " a b": -1.5})
    texts_df = create_stored_df(spark, "text string", [("a b",)])
    assert texts_df.select(pieces.encode("text", vocabulary)).first()[0] == [258]


def test_decode_skips_control_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces[" the"][0]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    ids_df = create_stored_df(
        spark,
        "ids array<int>",
        [([1, word_id, None, -5, 10**6, word_id, 2],), ([lead_byte_id],)],
    )
    assert bag(ids_df.select(pieces.decode("ids", vocabulary))) == bag(
        [("the the",), ("\ufffd",)]
    )
