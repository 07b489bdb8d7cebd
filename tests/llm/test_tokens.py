import os
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runsieve.llm.presets import VOCABULARY_FILE, load_word_encoder
from runsieve.llm.tokens import TextEncoder, _CachingTokenizer

EDGE_CASE_FRAGMENTS = [
    *"aJzIİΣß'sd.!<|>7 \t\n\x1c\x85\xa0̸̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'LL",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def encoder(spark) -> TextEncoder:
    return load_word_encoder(spark, 2)


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, ids, lengths),) = encoder.encode(iter([batch]))
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_all_latin1_character_pairs_match_full_text_encoding(encoder, plain_ids):
    characters = list(map(chr, range(256)))
    texts = [" ".join(f"{a}{b} x{a}{b}s" for b in characters) for a in characters]
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_case_and_punctuation_variants_hit_word_cache(plain_ids):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        word_encoder = _CachingTokenizer(file.read().decode())
    word_encoder.encode_by_word(pa.array(["été über internationalization , . !"]))
    word_encoder.tokenizer, word_encoder._model = Mock(
        wraps=word_encoder.tokenizer
    ), Mock(wraps=word_encoder._model)
    text = "Été, ÉTÉ. Über été! Internationalization."
    (ids,) = word_encoder.encode_by_word(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u4").tolist() == plain_ids(text)
    assert word_encoder.tokenizer.mock_calls == word_encoder._model.mock_calls == []


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(spark, path, 0, by_word=True)
    expected = Tokenizer.from_file(path).encode("Two  Words").ids
    assert encode_texts(TextEncoder(spark, path, 0), ["Two  Words", ""]) == [
        [*expected, 0],
        [0],
    ]
