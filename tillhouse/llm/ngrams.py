"""Hashed character n-gram features for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Number of characters hashed at a time. Bounds working memory regardless of text length.
_WINDOW = 1 << 18
# Fibonacci hashing constant (2^32 / golden ratio). The high bits of the product are well mixed.
_MULTIPLIER = np.uint32(0x9E3779B1)
# Non-alphanumeric ASCII characters are word separators. The last entry covers all non-ASCII ones.
_PARTS_WORDS = np.array([not chr(code).isalnum() for code in range(128)] + [False])
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class Ngrams:
    """Hashes the character n-grams of lowercased text into ``2 ** bits`` buckets.

    Word separators are treated as spaces. With ``within_words``, a separator may only appear at
    the start or end of an n-gram.
    """

    shortest: int
    longest: int
    bits: int
    within_words: bool = False

    @property
    def buckets(self) -> int:
        return 1 << self.bits

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's non-empty bucket ids in ascending order, and their counts."""
        if len(text) <= _WINDOW:
            return np.unique(np.concatenate(list(self.scan(text))), return_counts=True)
        counts = sum(
            np.bincount(bucket_ids, minlength=self.buckets)
            for bucket_ids in self.scan(text)
        )
        buckets = np.flatnonzero(counts)
        return buckets, counts[buckets]

    def scan(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bucket id of every n-gram in the text, in arrays of bounded length."""
        padded = f" {text.lower()} "
        for start in range(0, len(padded), _WINDOW):
            yield from self._scan_window(
                padded[start : start + _WINDOW + self.longest - 1]
            )

    def _scan_window(self, window: str) -> Iterator[np.ndarray]:
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32)
        is_separator = _PARTS_WORDS.take(code_points, mode="clip")
        code_points = np.where(is_separator, _SPACE, code_points)
        hashes = np.ones(len(code_points), np.uint32)
        is_within_word = np.ones(len(code_points), bool)
        for length in range(1, self.longest + 1):
            last_chars = code_points[length - 1 :][:_WINDOW]
            hashes = (hashes[: len(last_chars)] + last_chars) * _MULTIPLIER
            valid_hashes = hashes
            if self.within_words and length > 2:
                is_within_word = (
                    is_within_word[: len(last_chars)]
                    & ~is_separator[length - 2 :][: len(last_chars)]
                )
                valid_hashes = hashes[is_within_word]
            if length >= self.shortest:
                yield valid_hashes >> np.uint32(32 - self.bits)
