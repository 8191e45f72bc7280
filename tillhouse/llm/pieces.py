"""Encoding and decoding with a SentencePiece vocabulary.

An Aho-Corasick automaton over the pieces scans the text in one pass. At each character, its output
links list the pieces that end there, and each updates the best score for that position. This is the
Viterbi search of a unigram model (Kudo, ACL 2018). Text is not normalised, and out-of-vocabulary
characters fall back to their UTF-8 bytes, so the round trip is lossless.

BPE models use the same search with restricted transitions: one piece may follow another only if
running BPE on their concatenation returns the same two pieces. The only segmentation in which every
adjacent pair is valid is the one BPE produces for the whole text, so the ids match the original
tokenizer for both model types.
"""

from __future__ import annotations

import math
from array import array
from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform,
    when,
)

from tillhouse.llm.rows import as_column, collection_literal

# Subtracted from the lowest piece score to score a byte-fallback character.
_FALLBACK_PENALTY = 10.0
# Scores quantized to this binary scale sum exactly, so ties don't depend on position in the text.
_SCORE_SCALE = 1 << 20
# Limits of the per-task token id cache: number of character runs, and bytes per run.
_MAX_CACHED_RUNS = 1 << 19
_MAX_CACHED_RUN_BYTES = 48
_MAX_CACHED_TRANSITIONS = 1 << 20
_TRANSITION_SLOTS = 4_194_301
_RUNS_PER_BATCH = 1 << 14
_BYTES_PER_BATCH = 1 << 21
_ID_BYTES = 4

# A state's output link: (piece, length, score, allowed predecessors, next shorter match).
_Output = tuple[str, int, float, "_Predecessors", "_Output | None"]


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary, with whitespace markers replaced by plain spaces."""

    # The id and score of each normal piece.
    pieces: Mapping[str, tuple[int, float]]
    # The token id of each of the 256 byte values.
    byte_ids: tuple[int, ...]
    # The decoded bytes of each id; empty for control tokens.
    surfaces: tuple[bytes, ...]
    # Whether the scores are negated BPE merge ranks instead of log-probabilities.
    merges: bool = False

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a model file from any path that Spark can read."""
        model = spark.read.format("binaryFile").load(path).first()
        return cls.parse(bytes(model["content"]))

    @classmethod
    def parse(cls, serialized: bytes) -> Vocabulary:
        """Parse the vocabulary from a serialized model, which must have byte fallback.

        The model is treated as BPE if all its piece scores are integers.
        """
        model = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        normal_ids, byte_ids, surfaces = [], {}, []
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:-1]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(
                    piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
                )
                normal_ids.append(piece_id)
        if len(byte_ids) < 256:
            raise ValueError(
                "without byte fallback, the model cannot encode every text"
            )
        scores = [model.get_score(piece_id) for piece_id in normal_ids]
        is_bpe = all(score.is_integer() for score in scores)
        scores = [round(score * _SCORE_SCALE) / _SCORE_SCALE for score in scores]
        pieces = {
            surfaces[n].decode(): (n, score) for n, score in zip(normal_ids, scores)
        }
        return cls(
            pieces,
            tuple(byte_ids[byte] for byte in range(256)),
            tuple(surfaces),
            is_bpe,
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Prepend a space to the text and return the token ids of its best-scoring segmentation.

    Null returns null, and empty text returns an empty array. Ties go to the longer final piece.
    Invalid UTF-8 is replaced with U+FFFD. A literal U+2581, the model's whitespace marker, is
    encoded with byte fallback so that it survives a round trip.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _RunEncoder(vocabulary)
        for texts in batches:
            yield from map(encoder.encode, _split_batch(texts))

    text = as_column(text).cast("string")
    prefixed = when(text == "", "").otherwise(concat(lit(" "), text))
    utf8 = make_valid_utf8(prefixed).cast("binary")
    # Mark the UDF nondeterministic so the optimizer doesn't copy it into every expression using it.
    return arrow_udf(encode_batches, "array<int>").asNondeterministic()(utf8)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, stripping the leading space added by :func:`encode`.

    Null returns null. Control tokens and null or unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    # Latin-1 maps every byte to a character, so strings can hold partial UTF-8 sequences.
    surfaces = collection_literal(
        [piece.decode("latin-1") for piece in vocabulary.surfaces], "array<string>"
    )
    latin1_text = array_join(
        transform(ids, lambda piece_id: get(surfaces, piece_id)), ""
    )
    utf8 = F.encode(regexp_replace(latin1_text, "^ ", ""), "ISO-8859-1")
    return make_valid_utf8(utf8.cast("string"))


class PieceAutomaton:
    """An Aho-Corasick trie of the pieces, with failure and output links. State 0 is the root."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        scores = {piece: score for piece, (_, score) in vocabulary.pieces.items()}
        self.fallback_score = min(scores.values(), default=0.0) - _FALLBACK_PENALTY
        self.transitions = _BpeTransitions(scores)
        self.children: list[dict[str, int]] = [{}]
        piece_by_state = {self._insert(piece): piece for piece in vocabulary.pieces}
        self.failure = [0] * len(self.children)
        self.output: list[_Output | None] = [None] * len(self.children)
        queue = deque(self.children[0].values())
        while queue:
            state = queue.popleft()
            self.output[state] = self.output[self.failure[state]]
            if piece := piece_by_state.get(state):
                predecessors = _Predecessors(piece, self.transitions)
                self.output[state] = (
                    piece,
                    len(piece),
                    scores[piece],
                    predecessors,
                    self.output[state],
                )
            for character, child in self.children[state].items():
                self.failure[child] = self._step(self.failure[state], character)
                queue.append(child)

    def segment(self, text: str) -> list[int]:
        """Return the token ids of the text's best-scoring segmentation."""
        children = self.children
        output = self.output
        is_bpe = self.vocabulary.merges
        # Best score and last piece for each prefix. An empty piece indicates byte fallback.
        best_scores, last_pieces, state = [0.0], [""], 0
        for character in text:
            state = children[state].get(character) or self._step(
                self.failure[state], character
            )
            fallback_score = best_scores[-1] + self.fallback_score
            best_score = -math.inf if is_bpe else fallback_score
            best_piece = ""
            link = output[state]
            while link:
                piece, length, score, predecessors, link = link
                score += best_scores[-length]
                if score > best_score and (
                    not is_bpe or predecessors[last_pieces[-length]]
                ):
                    best_score, best_piece = score, piece
                    if is_bpe:
                        break
            best_scores.append(best_score if best_piece else fallback_score)
            last_pieces.append(best_piece)
        return self._trace_back(text, last_pieces)

    def _insert(self, piece: str) -> int:
        state = 0
        for character in piece:
            state = self.children[state].setdefault(character, len(self.children))
            if state == len(self.children):
                self.children.append({})
        return state

    def _step(self, state: int, character: str) -> int:
        while state and character not in self.children[state]:
            state = self.failure[state]
        return self.children[state].get(character, 0)

    def _trace_back(self, text: str, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if piece := last_pieces[end]:
                ids.append(self.vocabulary.pieces[piece][0])
                end -= len(piece)
            else:
                end -= 1
                ids += [
                    self.vocabulary.byte_ids[byte]
                    for byte in reversed(text[end].encode())
                ]
        return ids[::-1]


class _BpeTransitions(dict):
    """Determines which pieces may be adjacent under BPE, using each piece's merge history.

    Maps a piece to its successive first and last symbols, each with the score of the merge that
    consumes it, or to None if BPE doesn't build the piece in descending score order.
    """

    def __init__(self, scores: Mapping[str, float]):
        self.scores = scores
        self.remembered = 0

    def allows(self, left: str, right: str) -> bool:
        """Return whether BPE splits ``left + right`` into these pieces. ``left`` may be empty."""
        left_history = left and self[left]
        right_history = self[right]
        if not (left_history and right_history):
            *_, (symbols, _) = self._merging(left + right)
            return symbols == ([left, right] if left else [right])
        scores = self.scores
        prefixes = iter(right_history[0])
        prefix, prefix_merge_score = next(prefixes)
        for suffix, suffix_merge_score in left_history[1]:
            while True:
                boundary_score = scores.get(suffix + prefix)
                if (
                    boundary_score is not None
                    and boundary_score > suffix_merge_score
                    and boundary_score >= prefix_merge_score
                ):
                    return False
                if suffix_merge_score >= prefix_merge_score:
                    break
                prefix, prefix_merge_score = next(prefixes)
        return True

    def __missing__(self, piece: str) -> tuple[list, list] | None:
        prefixes, suffixes, merge_scores = {}, {}, []
        for symbols, merge_score in self._merging(piece):
            prefixes[symbols[0]] = suffixes[symbols[-1]] = merge_score
            merge_scores.append(merge_score)
        merges_in_order = piece in prefixes and merge_scores == sorted(
            merge_scores, reverse=True
        )
        self[piece] = (
            (list(prefixes.items()), list(suffixes.items()))
            if merges_in_order
            else None
        )
        return self[piece]

    def _merging(self, text: str) -> Iterator[tuple[list[str], float]]:
        """Yield (symbols, merge score) before each merge, then the final symbols with ``-inf``."""
        symbols, best_score = list(text), 0.0
        while best_score > -math.inf:
            pair_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=-math.inf)
            yield symbols, best_score
            if pair_scores:
                i = pair_scores.index(best_score)
                symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2 :]]


class _Predecessors(dict):
    """Lazy lookup of which pieces may precede a given piece, cached up to a shared size limit."""

    __slots__ = ("piece", "transitions")

    def __init__(self, piece: str, transitions: _BpeTransitions):
        self.piece, self.transitions = piece, transitions

    def __missing__(self, left: str) -> bool:
        allowed = self.transitions.allows(left, self.piece)
        if self.transitions.remembered < _MAX_CACHED_TRANSITIONS:
            self.transitions.remembered += 1
            self[left] = allowed
        return allowed


class _VectorizedBpeSearch:
    """An array-based BPE automaton that encodes many runs at once.

    Pieces are indexed from 1; index 0 means no piece.
    """

    def __init__(self, automaton: PieceAutomaton):
        pieces = automaton.vocabulary.pieces
        self.pieces = ["", *pieces]
        self.transitions = automaton.transitions
        index_by_piece = {piece: n for n, piece in enumerate(self.pieces)}
        self.ids = np.array(
            [0, *(piece_id for piece_id, _ in pieces.values())], np.int32
        )
        self.lengths = np.array([1, *map(len, pieces)])
        self.failure = np.array(automaton.failure)
        self.longest = np.array(
            [index_by_piece[link[0]] if link else 0 for link in automaton.output]
        )
        self.shorter = np.zeros(len(self.pieces), np.int64)
        for piece, *_, link in filter(None, automaton.output):
            self.shorter[index_by_piece[piece]] = index_by_piece[link[0]] if link else 0
        edges = sorted(
            (state << 32 | ord(character), child)
            for state, children in enumerate(automaton.children)
            for character, child in children.items()
        )
        self.edges, self.targets = np.array([*edges, (2**63 - 1, 0)]).T.copy()
        # Direct-mapped cache: each slot holds its latest piece pair, with the result in bit 0.
        self.answers = np.zeros(_TRANSITION_SLOTS, np.int64)

    def encode(self, runs: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode short runs as (run, packed ids) pairs, skipping runs that need byte fallback."""
        texts = list(map(bytes.decode, runs))
        ends = np.array(list(map(len, texts)))
        last_pieces = self._last_pieces(
            np.array(texts).view(np.uint32).reshape(len(texts), -1), ends
        )
        is_token_end = np.zeros(last_pieces.shape, bool)
        rows = np.arange(len(runs))
        while len(rows):
            is_token_end[rows, ends] = True
            ends = ends - self.lengths[last_pieces[rows, ends]]
            rows, ends = rows[ends > 0], ends[ends > 0]
        packed_ids = self.ids[last_pieces[is_token_end]].tobytes()
        spans = pairwise(
            [0, *(self.ids.itemsize * is_token_end.sum(axis=1).cumsum()).tolist()]
        )
        fallback_flags = (is_token_end & (last_pieces == 0)).any(axis=1).tolist()
        return (
            (run, packed_ids[start:end])
            for run, (start, end), needs_fallback in zip(runs, spans, fallback_flags)
            if not needs_fallback
        )

    def _last_pieces(
        self, code_points: np.ndarray, run_lengths: np.ndarray
    ) -> np.ndarray:
        last_pieces = np.zeros((len(code_points), code_points.shape[1] + 1), np.int32)
        states = np.zeros(len(code_points), np.int64)
        for end in range(1, last_pieces.shape[1]):
            rows = np.flatnonzero(run_lengths >= end)
            states[rows] = self._step(states[rows], code_points[rows, end - 1])
            pieces = self.longest[states[rows]]
            while len(rows := rows[pieces > 0]):
                pieces = pieces[pieces > 0]
                allowed = self._allowed(
                    last_pieces[rows, end - self.lengths[pieces]], pieces
                )
                last_pieces[rows[allowed], end] = pieces[allowed]
                pieces = np.where(allowed, 0, self.shorter[pieces])
        return last_pieces

    def _step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        edge_keys, inverse_indices = np.unique(
            states << 32 | code_points, return_inverse=True
        )
        edge_indices = self.edges.searchsorted(edge_keys)
        next_states = np.where(
            self.edges[edge_indices] == edge_keys, self.targets[edge_indices], 0
        )
        if (failed := (next_states == 0) & (edge_keys >> 32 > 0)).any():
            states, code_points = np.divmod(edge_keys[failed], 1 << 32)
            next_states[failed] = self._step(self.failure[states], code_points)
        return next_states[inverse_indices]

    def _allowed(self, left_pieces: np.ndarray, right_pieces: np.ndarray) -> np.ndarray:
        pair_keys = right_pieces * len(self.pieces) + left_pieces
        cache_entries = self.answers[pair_keys % _TRANSITION_SLOTS]
        is_cache_miss = cache_entries >> 1 != pair_keys
        missing_keys, inverse_indices = np.unique(
            pair_keys[is_cache_miss], return_inverse=True
        )
        allowed = [
            self.transitions.allows(self.pieces[left], self.pieces[right])
            for right, left in np.transpose(
                np.divmod(missing_keys, len(self.pieces))
            ).tolist()
        ]
        self.answers[missing_keys % _TRANSITION_SLOTS] = new_entries = (
            missing_keys << 1 | np.array(allowed, bool)
        )
        cache_entries[is_cache_miss] = new_entries[inverse_indices]
        return cache_entries & 1 == 1


class _RunEncoder(dict):
    """Splits texts into runs of characters, encodes each run and caches its packed token ids.

    A run ends between two characters that are never adjacent in any piece, such as a letter and the
    following space. Every segmentation has a boundary there, so runs can be encoded independently.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.automaton = PieceAutomaton(vocabulary)
        self.lockstep = (
            _VectorizedBpeSearch(self.automaton) if vocabulary.merges else None
        )
        # Whether a run ends between two bytes. Runs never end before a UTF-8 continuation byte.
        self.ends_run = np.ones((256, 256), bool)
        self.ends_run[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in vocabulary.pieces for pair in pairwise(piece.encode())
        }:
            self.ends_run[pair] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode UTF-8 texts as token ids. Only distinct runs are tokenized in Python."""
        non_null_texts = texts.fill_null(b"")
        utf8 = np.frombuffer(b"".join(non_null_texts.to_pylist()), np.uint8)
        text_offsets = _get_byte_offsets(non_null_texts)
        is_boundary = np.ones(len(utf8) + 1, bool)
        is_boundary[1:-1] = self.ends_run.take(
            utf8[:-1].astype(np.uint16) << 8 | utf8[1:]
        )
        is_boundary[text_offsets] = True
        run_offsets = np.flatnonzero(is_boundary)

        buffers = [None, pa.py_buffer(run_offsets), pa.py_buffer(utf8)]
        runs = pa.Array.from_buffers(pa.large_binary(), len(run_offsets) - 1, buffers)
        runs = runs.dictionary_encode()
        packed_ids = self._packed_ids(
            runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded_runs = pa.array(packed_ids, pa.large_binary()).take(runs.indices)
        id_offsets = (
            _get_byte_offsets(encoded_runs)[run_offsets.searchsorted(text_offsets)]
            // _ID_BYTES
        )
        ids = pa.Array.from_buffers(
            pa.int32(), id_offsets[-1], [None, encoded_runs.buffers()[2]]
        )
        return pa.ListArray.from_arrays(id_offsets, ids, mask=texts.is_null())

    def _packed_ids(self, runs: list[bytes]) -> list[bytes]:
        if len(self) >= _MAX_CACHED_RUNS:
            self.clear()
        if self.lockstep:
            uncached_runs = filterfalse(self.__contains__, runs)
            short_runs = sorted(
                (run for run in uncached_runs if len(run) <= _MAX_CACHED_RUN_BYTES),
                key=len,
            )
            for start in range(0, len(short_runs), _RUNS_PER_BATCH):
                self.update(
                    self.lockstep.encode(short_runs[start : start + _RUNS_PER_BATCH])
                )
        return list(map(self.__getitem__, runs))

    def __missing__(self, run: bytes) -> bytes:
        ids = array("i", self.automaton.segment(run.decode())).tobytes()
        if len(run) <= _MAX_CACHED_RUN_BYTES:
            self[run] = ids
        return ids


def _get_byte_offsets(values: pa.Array) -> np.ndarray:
    """Return each value's start offset in the concatenated bytes, followed by the total length."""
    return np.append(0, pc.binary_length(values).fill_null(0).to_numpy()).cumsum()


def _split_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into slices of about ``_BYTES_PER_BATCH``, keeping even longer texts whole."""
    _, starts = np.unique(
        _get_byte_offsets(texts)[:-1] // _BYTES_PER_BATCH, return_index=True
    )
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))
