"""Tokenize text inside Spark tasks using a ``tokenizers`` vocabulary file."""

import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from runsieve.llm.batches import (
    Batches,
    from_binary,
    split_batches,
    start_offsets,
    to_binary,
)
from runsieve.llm.shared_files import open_file
from runsieve.llm.word_cache import WordCache, Words

# Token ids are serialized as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = "<u4"

_MAX_BATCH_TEXT_BYTES = 2 * 1024**2

# Latin-1 lowercase letters.
_LOWERCASE_LETTERS = string.ascii_lowercase + "".join(
    filter(str.islower, map(chr, range(223, 256)))
)

# To support ``by_word``, a tokenizer must encode this text identically per word and as a whole.
_PROBE_TEXT = (
    f"It's  MIXED\tCase,\r\nnaïve (x2y) ... don't-stop! 3.14 ΟΔΟΣ 漢字 {_LOWERCASE_LETTERS} "
    f"ÉTÉ, Þú2 café's {string.ascii_lowercase} "
)


class TextEncoder:
    """Encodes full texts without adding special tokens, and appends ``end_id`` to each.

    Use ``by_word`` with tokenizers that lowercase, drop whitespace and never merge a letter with
    characters after its word. The token ids are identical, but caching means each distinct word is
    tokenized only about once per worker, which is several times faster.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, by_word: bool = False
    ):
        with open_file(path) as file:
            definition = file.read().decode()
        caching_tokenizer = _CachingTokenizer(definition)
        self.end_id, self._by_word = end_id, by_word
        self.id_count = max(caching_tokenizer.tokenizer.get_vocab_size(), end_id + 1)
        probe = pa.array([_PROBE_TEXT])
        if by_word and caching_tokenizer.encode_by_word(
            probe
        ) != caching_tokenizer.encode_whole(probe):
            raise ValueError(f"{path} cannot be applied word by word")
        # Python workers reuse broadcast values across tasks, including any state added to them.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode ``doc_id, text`` batches, yielding doc ids, flat token ids and tokens per doc."""
        state = self._shared.value
        if "worker" not in state:
            state["worker"] = _CachingTokenizer(state["definition"])
        encode = (
            state["worker"].encode_by_word
            if self._by_word
            else state["worker"].encode_whole
        )
        for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            token_ids, lengths = from_binary(encode(batch["text"]), TOKEN_ID_DTYPE)
            yield batch["doc_id"], np.insert(
                token_ids, np.cumsum(lengths), self.end_id
            ), lengths + 1


class _CachingTokenizer:
    """A tokenizer with a word cache. Both encode methods return each text's token ids as bytes."""

    def __init__(self, definition: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known = WordCache(self._encode_words)
        self._model = self.tokenizer.model
        self._spellings = {
            ord(letter): self._spelling(letter) for letter in _LOWERCASE_LETTERS
        }

        # Special tokens are case-sensitive, and so is the composition of combining marks.
        special_patterns = [
            re.escape(t.content)
            for t in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._needs_whole_text = "|".join([r"[\x{300}-\x{36F}]", *special_patterns])

    def encode_whole(self, texts: pa.Array) -> pa.Array:
        return pa.array([self._text_ids(text.as_py()) for text in texts], pa.binary())

    def encode_by_word(self, texts: pa.Array) -> pa.Array:
        needs_fallback = pc.match_substring_regex(texts, self._needs_whole_text)
        words, word_counts = _split_words(pc.if_else(needs_fallback, "", texts))
        encoded = _concat_binary_groups(self._known.look_up(words), word_counts)
        return pc.replace_with_mask(
            encoded, needs_fallback, self.encode_whole(texts.filter(needs_fallback))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Words of only lowercase letters skip normalization and pre-tokenization, the slowest steps.
        needs_fallback = pc.match_substring_regex(words, f"[^{_LOWERCASE_LETTERS}]")
        tokenize = self._model.tokenize
        token_ids = []
        offsets = [0]
        for word in (
            pc.if_else(needs_fallback, "", words)
            .to_numpy(zero_copy_only=False)
            .tolist()
        ):
            for token in tokenize(
                word if word.isascii() else word.translate(self._spellings)
            ):
                token_ids.append(token.id)
            offsets.append(len(token_ids))
        encoded = to_binary(
            np.frombuffer(array("I", token_ids), TOKEN_ID_DTYPE), np.diff(offsets)
        )
        return pc.replace_with_mask(
            encoded, needs_fallback, self.encode_whole(words.filter(needs_fallback))
        )

    def _text_ids(self, text: str) -> bytes:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoding.ids).tobytes()

    def _spelling(self, letter: str) -> str:
        """Return the letter's pre-tokenized form, e.g. one character per byte."""
        if (pre_tokenizer := self.tokenizer.pre_tokenizer) is None:
            return letter
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))


def _split_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return all words, with Latin-1 letters lowercased, and the word count of each text.

    Splits on whitespace and between a letter and a following ASCII non-letter.
    """
    data, sizes = from_binary(texts, "u1")
    # Setting bit 0x20 lowercases an ASCII letter.
    lowered = data | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    # The same applies to the byte after 0xC3, except for the pairs × ÷ and ß ÿ.
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowered[1:] != 0xB7) & (lowered[1:] != 0xBF)
    data = data | is_letter.view("u1") * np.uint8(0x20)
    is_non_space = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space[:-1] != is_non_space[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    )
    is_boundary[start_offsets(sizes)] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_non_space)
    ends = np.flatnonzero(is_boundary[1:] & is_non_space) + 1
    return Words(data, starts, ends), np.diff(
        starts.searchsorted(np.cumsum(sizes)), prepend=0
    )


def _concat_binary_groups(values: pa.Array, group_sizes: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values in groups of ``group_sizes``, without copying data."""
    _, offsets, data = values.buffers()
    group_offsets = np.frombuffer(offsets, np.int32)[
        values.offset + np.append(0, np.cumsum(group_sizes))
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(group_sizes), [None, pa.py_buffer(group_offsets), data]
    )
