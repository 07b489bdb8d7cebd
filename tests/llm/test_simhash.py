import random
from itertools import combinations

import pytest
import xxhash

from runsieve.llm.components import connected_components
from runsieve.llm.simhash import (
    find_close_pairs,
    choose_code_length,
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    lowercase_words,
    make_clean_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

NEAR_DUPLICATES = [
    (2000 + n, generate_text(7, 900) + f" edit{n}", "en", "web") for n in range(25)
]
ROWS = [*make_clean_rows(20), *NEAR_DUPLICATES, *EDGE_CASE_ROWS]


def reference_fingerprint(text: str | None) -> int:
    words = lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_int64(sum(1 << bit for bit in bits))


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [reference_fingerprint(row[1]) for row in ROWS]
    indices = range(len(ROWS))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    return [
        (
            ROWS[n][0],
            fingerprints[n],
            min({ROWS[m][0] for m in group} - {None}, default=None),
            len(group),
        )
        for group in reference_components(indices, edges)
        for n in group
    ]


def test_simhash_leaves_tied_bits_unset():
    first, second = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c", b"b c d")
    )
    assert compute_simhash(b" A\tb  C\nd", 3) == to_int64(first & second)


def test_components_match_brute_force(spark, split_everything, expected):
    assert_same_rows(find_near_duplicates(documents(spark, ROWS)), expected)


def test_deduplication_keeps_one_row_per_component(spark, expected):
    df = documents(spark, ROWS)
    deduped_df = drop_near_duplicates(df)
    component_ids = {row[2] for row in expected} - {None}
    assert deduped_df.columns == df.columns
    # ID 1008 and the null ID each represent two components.
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in [*component_ids, 1008, None, None]],
    )


def test_63_bit_code_produces_same_components(spark, expected, monkeypatch):
    assert [
        choose_code_length(10**9, 2),
        choose_code_length(10**10, 2),
        choose_code_length(10**10, 4),
    ] == [31, 63, 31]
    monkeypatch.setattr("runsieve.llm.simhash.SHORT_CODE_CAPACITY", 10)
    assert_same_rows(find_near_duplicates(documents(spark, ROWS)), expected)


@pytest.mark.parametrize("code_bits", [31, 63])
@pytest.mark.parametrize("max_distance, residents_per_task", [(2, 2), (3, 512)])
def test_finds_all_pairs_within_max_hamming_distance(
    spark, max_distance, residents_per_task, code_bits
):
    rng, fingerprints = random.Random(0), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]:
        # Bits 0, 31 and 62 map to the same position in the 31-bit code; 0 and 63 in the 63-bit code.
        candidate_bits = [0, 31, 62, 63, *rng.sample(range(1, 62), 8)]
        for _ in range(60):
            flipped = {*rng.sample(candidate_bits, rng.randint(0, 4))}
            fingerprints.add(to_int64(centre ^ sum(1 << bit for bit in flipped)))
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    actual_pairs = collect_rows(
        find_close_pairs(df, max_distance, residents_per_task, code_bits)
    )
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert set(map(frozenset, actual_pairs)) == set(map(frozenset, expected_pairs))


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(60)]
    star = [(-1, -n) for n in range(1, 200)]
    edges = [
        *chain,
        *star,
        *((rng.randint(100, 400), rng.randint(100, 400)) for _ in range(150)),
    ]
    rng.shuffle(edges)
    edges_df = create_local_df(spark, edges, "a long, b long")
    groups = {}
    for node, root in collect_rows(connected_components(edges_df, links_per_task=90)):
        groups.setdefault(root, {root}).add(node)
    expected_groups = reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert set(map(frozenset, groups.values())) == {
        group for group in expected_groups if len(group) > 1
    }


def test_rejects_too_large_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_close_pairs(create_local_df(spark, [], "fingerprint bigint"), 9)
