"""Score texts with a hidden Markov language model trained on the corpus itself.

Each text is split into words, ASCII-lowercased and terminated with an end token. Frequent tokens
get their own HMM symbol. All others map to a single rare symbol, whose probability is split in
proportion to their add-one smoothed counts in the full vocabulary, with one count reserved for
out-of-vocabulary words.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
)

from runsieve.functions.logic import is_true
from runsieve.llm.batches import Batches, split_batches, start_offsets, to_binary
from runsieve.llm.frames import materialize_and_clean_up, materialize_bulk
from runsieve.llm.hmm import (
    SYMBOL_DTYPE,
    HiddenMarkovModel,
    baum_welch_step,
    initialize_hmm,
)
from runsieve.llm.text import id_and_text
from runsieve.operators.joins import salted_join
from runsieve.sources.scratch import materialize

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""

# Longer tokens are never broadcast, which also bounds the broadcast size in bytes.
_HEAD_TOKEN_BYTES = 128

_MAX_BATCH_TEXT_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Up to ``max_symbols`` tokens that occur at least ``min_symbol_count`` times get their own
    emission probabilities. Counts for the top ``broadcast_tokens`` tokens are broadcast, so only
    rare words need a join.
    """

    states: int = 8
    passes: int = 5
    max_symbols: int = 32_767
    min_symbol_count: int = 5
    broadcast_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if self.max_symbols > np.iinfo(SYMBOL_DTYPE).max:
            raise ValueError(
                f"max_symbols must be at most {np.iinfo(SYMBOL_DTYPE).max}"
            )


class _Vocabulary(NamedTuple):
    """Counts for all tokens (``table``) and for the most frequent ones (``head``).

    The first ``symbols`` tokens in ``head`` have their own HMM symbol.
    """

    table: DataFrame
    head: pa.Table
    symbols: int
    tokens: int
    distinct: int

    def symbol_counts(self) -> np.ndarray:
        """Return the count of each symbol, with the shared rare symbol last."""
        frequent_counts = self.head["n"].to_numpy()[: self.symbols]
        return np.append(frequent_counts, self.tokens - frequent_counts.sum())


def score_documents(
    documents: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents that do not match ``held_out``, then score every document.

    Returns one row per input row: ``doc_id, held_out, n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram
    model) and ``score`` (log10 probability under the hidden Markov model).

    A null or empty text is treated as a single end token. Long texts are scored without truncation
    or underflow. Rows with duplicate or null ids are trained on and scored individually. If there
    is no training data, all scores are 0. Empty input returns an empty result; other columns are
    ignored.
    """
    is_held_out = lit(False) if held_out is None else is_true(held_out)
    texts = documents.select(
        *id_and_text(id_col, text_col), is_held_out.alias("held_out")
    )
    return materialize_and_clean_up(
        documents.sparkSession, lambda: _train_and_score(texts, settings)
    )


def _train_and_score(texts: DataFrame, settings: ModelSettings) -> DataFrame:
    vocabulary = _count_tokens(texts.filter("NOT held_out").select("text"), settings)
    encoded = _encode(texts, vocabulary)

    model = initialize_hmm(vocabulary.symbol_counts(), settings.states, settings.seed)
    for _ in range(settings.passes):
        model = baum_welch_step(model, encoded.filter("NOT held_out"))

    scored = _with_likelihood(encoded, model).join(
        _compute_tail_counts(encoded, vocabulary), "row", "left"
    )
    unigram_log_normalizer = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
    rare_vocab_size = vocabulary.distinct - vocabulary.symbols
    rare_log_normalizer = math.log10(
        vocabulary.symbol_counts()[-1] + rare_vocab_size + 1
    )
    return scored.fillna(0, ["tail_known", "tail_logs"]).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "head_known + tail_known AS n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        f"symbol_logs + rare_logs + tail_logs - n_tokens * {unigram_log_normalizer}D AS base_score",
        f"likelihood + rare_logs + tail_logs - n_rare * {rare_log_normalizer}D AS score",
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text. A trailing space is appended so the split ends with ``END_TOKEN``."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


def _count_tokens(texts: DataFrame, settings: ModelSettings) -> _Vocabulary:
    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            batch_counts = pc.value_counts(_tokenize(batch["text"]).flatten())
            yield pa.record_batch(batch_counts.flatten(), ["token", "n"])

    partial_counts = texts.mapInArrow(compute_partial_counts, "token string, n bigint")
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)"
    ).first()

    # Pick the head's count threshold from a histogram to avoid sorting the full vocabulary.
    histogram = (
        counts.groupBy("n").count().orderBy(desc("n")).head(settings.broadcast_tokens)
    )
    head_sizes = accumulate(num_words for _, num_words in histogram)
    thresholds = (
        row.n
        for row, size in zip(histogram, head_sizes)
        if size <= settings.broadcast_tokens
    )
    min_count = min(thresholds, default=num_tokens + 1)
    head = counts.filter(
        f"n >= {min_count} AND octet_length(token) <= {_HEAD_TOKEN_BYTES}"
    ).toArrow()
    head = head.sort_by([("n", "descending"), ("token", "ascending")]).combine_chunks()
    num_frequent = int((head["n"].to_numpy() >= settings.min_symbol_count).sum())
    return _Vocabulary(
        counts, head, min(num_frequent, settings.max_symbols), num_tokens, vocab_size
    )


def _encode(texts: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Materialize each text's symbols, head-token sums of log10(count + 1), and tail tokens."""
    head_broadcast = texts.sparkSession.sparkContext.broadcast(vocabulary.head)
    rare_symbol = vocabulary.symbols

    def encode_batches(batches: Batches) -> Batches:
        head = head_broadcast.value
        log_counts = np.append(np.log10(head["n"].to_numpy() + 1), 0.0)
        for batch in split_batches(batches, "text", _MAX_BATCH_TEXT_BYTES):
            token_lists = _tokenize(batch["text"])
            tokens = token_lists.flatten()
            lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
            starts = start_offsets(lengths)
            ranks = pc.index_in(tokens, head["token"]).fill_null(len(head)).to_numpy()
            is_rare = ranks >= rare_symbol
            in_tail = ranks == len(head)
            token_log_counts = log_counts[ranks]
            tail_sizes = np.add.reduceat(in_tail, starts, dtype=np.int64)
            tail_offsets = pa.array(np.append(0, np.cumsum(tail_sizes)), pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": lengths,
                    "head_known": lengths - tail_sizes,
                    "n_rare": np.add.reduceat(is_rare, starts, dtype=np.int64),
                    "symbol_logs": np.add.reduceat(token_log_counts * ~is_rare, starts),
                    "rare_logs": np.add.reduceat(token_log_counts * is_rare, starts),
                    "symbols": to_binary(
                        ranks.clip(max=rare_symbol).astype(SYMBOL_DTYPE), lengths
                    ),
                    "tail": pa.ListArray.from_arrays(
                        tail_offsets, tokens.filter(in_tail)
                    ),
                }
            )

    schema = """
        doc_id bigint, held_out boolean, n_tokens bigint, head_known bigint, n_rare bigint,
        symbol_logs double, rare_logs double, symbols binary, tail array<string>
    """
    encoded = texts.mapInArrow(encode_batches, schema)
    return materialize_bulk(encoded.withColumn("row", monotonically_increasing_id()))


def _compute_tail_counts(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Count each row's in-vocabulary tail tokens and sum their log10(count + 1).

    The join is salted because a tail token can still be a hot key if it is too long for the head
    or is frequent only in held-out texts.
    """
    tail_tokens = encoded.select("row", explode("tail").alias("token"))
    known_tokens = salted_join(
        tail_tokens, vocabulary.table.hint("shuffle_hash"), ["token"]
    )
    log_count_sum = F.sum(log10(col("n") + 1)).alias("tail_logs")
    return known_tokens.groupBy("row").agg(
        count("*").alias("tail_known"), log_count_sum
    )


def _with_likelihood(encoded: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            likelihoods = pa.array(model.log10_likelihoods(batch["symbols"]))
            yield batch.drop_columns("symbols").append_column("likelihood", likelihoods)

    sequences = encoded.drop("tail")
    return sequences.mapInArrow(
        score_batches, f"{sequences.drop('symbols').schema.toDDL()}, likelihood double"
    )
