import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from runsieve.llm.chains import PackedSequences
from runsieve.llm.hmm import SYMBOL_DTYPE, HiddenMarkovModel, baum_welch_step
from runsieve.llm.language_model import ModelSettings, score_documents
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, lowercase_words, make_clean_rows
from tests.support import assert_same_rows

RNG = np.random.default_rng(0)
MODEL = HiddenMarkovModel(
    RNG.dirichlet(np.ones(3)),
    RNG.dirichlet(np.ones(3), 3),
    RNG.dirichlet(np.ones(4), 3).T,
)
SEQUENCES = [[1, 3], [0], [2, 2, 0, 1, 3], [3, 1], [0, 1, 2]]


def to_binary_array(sequences) -> pa.Array:
    return pa.array(
        [np.array(symbols, SYMBOL_DTYPE).tobytes() for symbols in sequences]
    )


def all_paths(symbols) -> dict[tuple, float]:
    return {
        path: MODEL.initial[path[0]]
        * math.prod(MODEL.transition[state_pair] for state_pair in pairwise(path))
        * MODEL.emission[symbols, path].prod()
        for path in product(range(3), repeat=len(symbols))
    }


def test_forward_algorithm_matches_brute_force():
    expected = [math.log10(sum(all_paths(symbols).values())) for symbols in SEQUENCES]
    assert MODEL.log10_likelihoods(to_binary_array(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force():
    starts, transitions, emissions = (np.zeros(param.shape) for param in MODEL)
    for symbols in SEQUENCES:
        paths = all_paths(symbols)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            starts[path[0]] += posterior
            np.add.at(emissions, (symbols, path), posterior)
            for state_pair in pairwise(path):
                transitions[state_pair] += posterior
    expected = np.vstack([starts, transitions, emissions])
    assert MODEL.expected_counts(to_binary_array(SEQUENCES)) == pytest.approx(
        expected, rel=1e-5
    )


def test_viterbi_finds_most_likely_path():
    packed = PackedSequences(np.array([len(symbols) for symbols in SEQUENCES]))
    initial, transition, emission = map(np.log, MODEL)
    states = packed.viterbi(
        initial, transition, emission[np.concatenate(SEQUENCES)[packed.order]]
    )
    best_paths = [max(paths, key=paths.get) for paths in map(all_paths, SEQUENCES)]
    assert states.tolist() == np.concatenate(best_paths)[packed.order].tolist()


def test_viterbi_keeps_precision_on_long_sequences():
    expected = np.arange(50_000) % 3
    scores = (1000 + 0.25 * np.eye(3)[expected]).astype(np.float32)
    zeros = np.zeros((3, 3), np.float32)
    assert np.array_equal(
        PackedSequences(np.array([len(expected)])).viterbi(zeros[0], zeros, scores),
        expected,
    )


def test_baum_welch_step_increases_likelihood_regardless_of_partitioning(spark):
    sequences = to_binary_array(SEQUENCES * 40)
    df = create_local_df(spark, zip(sequences.to_pylist()), "symbols binary")
    baseline, partitioned = (baum_welch_step(MODEL, df.repartition(n)) for n in (1, 5))
    for left, right in zip(baseline, partitioned):
        assert left == pytest.approx(right, rel=1e-4)
    assert (
        baseline.log10_likelihoods(sequences).sum()
        > MODEL.log10_likelihoods(sequences).sum()
    )


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(spark):
    rows = [*make_clean_rows(150), *EDGE_CASE_ROWS]
    settings = ModelSettings(states=4, passes=3, broadcast_tokens=900)
    scores = score_documents(
        documents(spark, rows), col("doc_id") % 4 == 1, settings
    ).collect()

    tokens = [[*lowercase_words(row[1]), None] for row in rows]
    held_out = [(row[0] or 0) > 0 and row[0] % 4 == 1 for row in rows]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            row[0],
            is_held_out,
            len(doc),
            sum(token in counts for token in doc),
            counts.total(),
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in doc),
        )
        for row, doc, is_held_out in zip(rows, tokens, held_out)
    ]
    assert_same_rows([row[:-1] for row in scores], expected)
    assert all(-math.inf < row.score < 0 for row in scores)
    eval_rows = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in eval_rows) / sum(
        row.n_tokens for row in eval_rows
    )
    assert gain > 0.1


def test_hot_tokens_outside_broadcast_vocabulary_are_counted_exactly(
    spark, split_everything
):
    long_word = "x" * 200
    train_rows = [(n, f"{long_word} " * 10, "en", "web") for n in range(30)]
    eval_rows = [(100 + n, f"{long_word} unseen " * 10, "en", "web") for n in range(30)]
    df = documents(spark, [*train_rows, *eval_rows])
    scores = score_documents(df, col("doc_id") >= 100, ModelSettings(passes=1))

    known_score = 10 * math.log10(301 / 333) + math.log10(31 / 333)
    expected = [(11, 11, known_score)] * 30 + [
        (21, 11, known_score + 10 * math.log10(1 / 333))
    ] * 30
    assert_same_rows(scores.select("n_tokens", "n_known", "base_score"), expected)


def test_model_reduces_to_unigram_when_max_symbols_is_zero(spark):
    settings = ModelSettings(passes=1, max_symbols=0, broadcast_tokens=50)
    for row in score_documents(
        documents(spark, make_clean_rows(10)), None, settings
    ).collect():
        assert row.score == pytest.approx(row.base_score)


def test_scores_are_zero_without_training_data(spark):
    scores = score_documents(
        documents(spark, EDGE_CASE_ROWS[:5]), lit(True), ModelSettings(passes=1)
    )
    assert_same_rows(
        scores.select("n_known", "base_score", "score"), [(0, 0.0, 0.0)] * 5
    )
