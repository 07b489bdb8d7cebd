import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from runsieve.llm.batches import from_binary, start_offsets
from runsieve.llm.word_cache import WordCache, Words

# Short words, and long ones that differ only in the middle.
PARTS = st.text("a!\x00é", min_size=1, max_size=10)
WORDS = PARTS | PARTS.map("beginning{}and-ending".format)


def pack_words(words: list[str]) -> Words:
    data, sizes = from_binary(pa.array(words, pa.string()), "u1")
    return Words(data, start_offsets(sizes), np.cumsum(sizes))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(WORDS)), st.sampled_from([0, 200, 10**6]), st.integers(1, 8))
def test_lookup_is_correct_despite_collisions_and_size_limits(
    batches, max_bytes, slot_bits
):
    cache = WordCache(pc.utf8_reverse, max_bytes, slot_bits)
    for words in batches * 2:
        assert cache.look_up(pack_words(words)).to_pylist() == [
            w[::-1].encode() for w in words
        ]


def test_rare_words_are_evicted_and_early_words_are_encoded_once():
    encoded_words = []

    def encode(words: pa.Array) -> pa.Array:
        encoded_words.extend(words.to_pylist())
        return words

    cache = WordCache(encode, max_bytes=10_000)
    common_words = ["the", "достопримечательность"]
    for batch_id in range(100):
        cache.look_up(
            pack_words([*common_words * 3, *(f"rare{batch_id}x{i}" for i in range(20))])
        )
        assert cache.nbytes < 11_000
    assert [encoded_words.count(word) for word in common_words] == [1, 1]
