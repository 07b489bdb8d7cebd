"""Batch tokenisation and per-token feature extraction for the secret tagger."""

import string
from collections.abc import Sequence

import numpy as np

from runsieve.llm.batches import start_offsets
from runsieve.llm.crf import FEATURE_VALUES

# Bit flags for word character classes. A word's shape is the union of its characters' flags.
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _JOINER, _SLASH, _NOT_ASCII = (
    1 << bit for bit in range(7)
)
_CHAR_CLASS_MEMBERS = {
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
    _NOT_HEX: string.ascii_lowercase[6:] + string.ascii_uppercase[6:],
    _JOINER: "_-",
    _SLASH: "+/",
    _NOT_ASCII: "".join(map(chr, range(128, 256))),
}
_CHAR_CLASS_MASKS = np.array(
    [
        sum(bit for bit, members in _CHAR_CLASS_MEMBERS.items() if chr(code) in members)
        for code in range(256)
    ],
    np.uint8,
)

_LENGTH_BUCKETS = np.digitize(np.arange(65), [2, 4, 6, 8, 12, 16, 20, 28, 40, 64])
_MIXTURE_STEPS = 6

# Keeps 8-byte reads around any token within bounds.
_PADDING = " " * 8


class Tokens:
    """Word and single-character punctuation tokens for a batch of texts, one sequence per line.

    ``starts`` and ``ends`` are code point offsets into the newline-joined texts. ``text_starts``
    holds the offset at which each text begins.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "\n".join([_PADDING, *texts, _PADDING])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self._characters = code_points.astype(np.uint8) | (
            (code_points > 127).view(np.uint8) << 7
        )
        self._classes = _CHAR_CLASS_MASKS.take(self._characters)

        in_word = self._classes > 0
        is_visible = self._characters > ord(" ")
        is_boundary = ~(in_word[1:] & in_word[:-1])
        self.starts = np.flatnonzero(is_visible[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_visible[:-1] & is_boundary) + 1
        self.text_starts = np.cumsum(
            [len(text) + 1 for text in [_PADDING, *texts[:-1]]]
        )
        first_tokens = self.starts.searchsorted(self.text_starts)
        self._per_text = np.diff(first_tokens, append=len(self.starts))
        tokens_per_line = np.diff(
            self.starts.searchsorted(np.flatnonzero(self._characters == ord("\n")))
        )
        self.line_lengths = tokens_per_line[tokens_per_line > 0]

    def tallies(self) -> np.ndarray:
        """Return three rows of per-text counts: tokens, punctuation and assignment operators."""
        first_chars = self._characters[self.starts]
        bounds = np.cumsum(self._per_text)
        masks = _CHAR_CLASS_MASKS.take(first_chars) == 0, np.isin(
            first_chars, list(b":=")
        )
        counts = [
            np.diff(np.flatnonzero(mask).searchsorted(bounds), prepend=0)
            for mask in masks
        ]
        return np.stack([self._per_text, *counts])

    def features(self, token_counts: np.ndarray | None = None) -> list[np.ndarray]:
        """Extract shape, form and suffix features for each token and its neighbours.

        Also includes document-level features for the rarity of punctuation and assignments. If a
        text is a chunk of a document, pass the full document's ``tallies()`` as ``token_counts``.
        """
        shape, form = self._shapes_and_forms()
        is_word = self._classes[self.starts] > 0
        is_mixed = form % _MIXTURE_STEPS > 0
        long_suffix = self._hashed_endings(6)
        short_suffix = self._hashed_endings(3)

        # Neighbours are looked up by index. Beyond the line, index -1 selects a padding value of 0.
        index = np.arange(len(shape))
        line_starts = start_offsets(self.line_lengths)
        prev_index, next_index = index - 1, index + 1
        prev_index[line_starts] = next_index[line_starts - 1] = -1
        prev_word_index = np.append(
            -1, np.maximum.accumulate(np.where(is_word, index, -1))[:-1]
        )
        prev_word_index[prev_word_index < np.repeat(line_starts, self.line_lengths)] = (
            -1
        )

        def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return np.append(values, 0)[indices]

        prev_shape = gather(shape, prev_index)
        prev_suffix = gather(short_suffix, prev_word_index)
        token_counts = self.tallies() if token_counts is None else token_counts
        rarities = (
            np.log2((token_counts[0] + 1) / (token_counts[1:] + 1))
            .astype(np.intp)
            .clip(max=6)
        )
        return [
            shape,
            form,
            long_suffix,
            prev_shape,
            gather(prev_shape, prev_index),
            gather(shape, next_index),
            gather(form, prev_index),
            gather(form, next_index),
            gather(long_suffix, prev_word_index),
            prev_suffix ^ is_mixed,
            gather(prev_suffix, prev_word_index),
            gather(long_suffix, next_index),
            *(2 * np.repeat(rarity, self._per_text) + is_mixed for rarity in rarities),
        ]

    def _shapes_and_forms(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the shape and form features of each token.

        Shape encodes the character classes or punctuation character, and whether the token directly
        follows the previous one. Form encodes the length bucket and the rate of transitions between
        lowercase letters, uppercase letters and digits.
        """
        classes = self._classes
        first_chars = self._characters[self.starts].astype(np.intp)
        token_classes = np.bitwise_or.reduceat(classes, self.starts)
        is_adjacent = self.starts == np.append(0, self.ends[:-1])
        shape = (
            2 * np.where(token_classes > 0, token_classes, 128 + first_chars)
            + is_adjacent
        )

        char_type = classes & (_LOWER | _UPPER | _DIGIT)
        is_transition = (
            (char_type[1:] != char_type[:-1])
            & (char_type[1:] > 0)
            & (char_type[:-1] > 0)
        )
        is_transition &= (char_type[:-1] != _UPPER) | (char_type[1:] != _LOWER)
        token_indices = self.ends.searchsorted(
            np.flatnonzero(is_transition), side="right"
        )
        lengths = self.ends - self.starts
        transition_rate = np.ceil(
            10 * np.bincount(token_indices, minlength=len(lengths)) / lengths
        )
        rate_bucket = transition_rate.clip(max=_MIXTURE_STEPS - 1).astype(np.intp)
        return (
            shape,
            _MIXTURE_STEPS * (_LENGTH_BUCKETS.take(lengths, mode="clip") + 1)
            + rate_bucket,
        )

    def _hashed_endings(self, suffix_length: int) -> np.ndarray:
        """Hash each token's suffix case-insensitively, so the ends of API_KEY and apikey match."""
        windows = np.ndarray(
            len(self._characters) - 7, "<u8", self._characters | 32, strides=1
        )
        excess_bytes = (
            (suffix_length - (self.ends - self.starts)).clip(min=0).astype(np.uint64)
        )
        suffixes = (
            windows[self.ends - suffix_length] & np.uint64(256**suffix_length - 1)
        ) >> (8 * excess_bytes)
        hashes = (suffixes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)
        return hashes.astype(np.intp) & (FEATURE_VALUES - 1)
