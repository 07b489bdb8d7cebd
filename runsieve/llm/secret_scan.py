"""Credential detection and redaction using regex rules and a conditional random field (CRF)."""

import random
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from runsieve.llm.batches import byte_lengths, slice_by_size
from runsieve.llm.crf import BEGIN, INSIDE, OUTSIDE, ConditionalRandomField, fit_crf
from runsieve.llm.frames import bounded_sample
from runsieve.llm.secret_examples import Example, inject_synthetic_values
from runsieve.llm.secret_features import Tokens
from runsieve.llm.text import id_and_text

# Maps each kind to a regex, whose first group captures the secret, and a minimum secret length.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# Span kind for secrets detected only by the CRF.
CRF_KIND = "crf"

PLACEHOLDER = "[SECRET]"

_ANY_RULE_PATTERN = "|".join(pattern for pattern, _ in RULES.values())
_MAX_BATCH_TEXT_BYTES = 1024**2
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A secret's kind and code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def find_rule_spans(text: str, values_only: bool = False) -> list[Span]:
    """Return the leftmost non-overlapping matches of each rule in ``RULES``.

    An assignment's span starts at its key name, or at its value if ``values_only`` is set.
    """
    return [
        Span(kind, *match.span(1 if values_only else 0))
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]


def fit_tagger(examples: Sequence[Example]) -> ConditionalRandomField:
    """Train the CRF tagger on examples with labelled secret spans."""
    tokens = Tokens([example.text for example in examples])
    is_secret = np.zeros(len(tokens.starts), bool)
    for offset, example in zip(tokens.text_starts, examples):
        for start, end in example.spans:
            first_token = tokens.ends.searchsorted(offset + start, side="right")
            is_secret[first_token : tokens.starts.searchsorted(offset + end)] = True
    is_continuation = np.append(
        False, is_secret[:-1] & (tokens.ends[:-1] == tokens.starts[1:])
    )
    tags = np.where(is_secret, np.where(is_continuation, INSIDE, BEGIN), OUTSIDE)
    return fit_crf(tokens.features(), tags, tokens.line_lengths)


def bootstrap_tagger(
    documents: DataFrame,
    text: str = "text",
    sample_size: int = 250,
    max_sample_chars: int = 2000,
    seed: int = 0,
) -> ConditionalRandomField:
    """Train the CRF tagger for an unlabelled corpus.

    Samples up to ``sample_size`` documents of at most ``max_sample_chars`` as background text.
    Synthetic secrets and hard negatives are injected into them and into 200 empty documents. The
    injected secrets and any ``RULES`` matches serve as labels.
    """
    short_texts = documents.select(col(text).alias("text")).filter(
        length("text") <= max_sample_chars
    )
    samples = bounded_sample(short_texts, sample_size, seed, documents.count())[
        "text"
    ].to_pylist()
    rng, examples = random.Random(seed), []
    for sample in [*samples, *[""] * 200]:
        augmented, spans = inject_synthetic_values(
            sample, rng.randint(1, 5 if sample else 14), rng
        )
        starts = {start for start, _ in spans}
        rule_spans = find_rule_spans(augmented, values_only=True)
        extra_spans = [
            (start, end) for _, start, end in rule_spans if start not in starts
        ]
        examples.append(Example(augmented, [*spans, *extra_spans]))
    return fit_tagger(examples)


def predict_spans(
    tagger: ConditionalRandomField,
    texts: Sequence[str],
    chunk_chars: int = _MAX_BATCH_TEXT_BYTES,
) -> list[list[Span]]:
    """Predict the secret spans in each text by Viterbi decoding all tokens.

    Texts longer than ``chunk_chars`` are decoded in line-aligned chunks. This gives the same spans
    while holding only one chunk's features in memory at a time.
    """
    decoded = _decode(
        tagger, [text if len(text) <= chunk_chars else "" for text in texts]
    )
    return [
        (
            spans
            if len(text) <= chunk_chars
            else _decode_in_chunks(tagger, text, chunk_chars)
        )
        for text, spans in zip(texts, decoded)
    ]


def _decode_in_chunks(
    tagger: ConditionalRandomField, text: str, chunk_chars: int
) -> list[Span]:
    boundaries = [0]
    while boundaries[-1] < len(text):
        boundaries.append(
            text.find("\n", boundaries[-1] + chunk_chars) + 1 or len(text)
        )
    token_counts = sum(
        Tokens([text[start:end]]).tallies() for start, end in pairwise(boundaries)
    )
    return [
        Span(CRF_KIND, start + span.start, start + span.end)
        for start, end in pairwise(boundaries)
        for span in _decode(tagger, [text[start:end]], token_counts)[0]
    ]


def _decode(
    tagger: ConditionalRandomField,
    texts: Sequence[str],
    token_counts: np.ndarray | None = None,
) -> list[list[Span]]:
    tokens, spans = Tokens(texts), [[] for _ in texts]
    if len(tokens.starts):
        tags = tagger.decode(tokens.features(token_counts), tokens.line_lengths)
        starts = tokens.starts[tags == BEGIN]
        ends = tokens.ends[(tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)]
        text_indices = tokens.text_starts.searchsorted(starts, side="right") - 1
        span_offsets = (
            np.column_stack([starts, ends]) - tokens.text_starts[text_indices, None]
        )
        for text_index, offsets in zip(text_indices, span_offsets.tolist()):
            spans[text_index].append(Span(CRF_KIND, *offsets))
    return spans


def find_secrets(
    documents: DataFrame,
    tagger: ConditionalRandomField | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans``, an array of ``kind, start, end``, for each input row.

    Includes every full ``RULES`` match (for an assignment, from the key name to the end of the
    value) and every tagger span those matches do not fully cover. Spans are sorted by start offset,
    then in rule order with tagger spans last. If no ``tagger`` is given, one is bootstrapped.

    Null and empty texts have no spans. Texts are never truncated. Rows are scanned independently,
    so null and duplicate ids are preserved. Empty input gives an empty result; other columns are
    ignored.
    """
    tagger = tagger or bootstrap_tagger(documents, text)
    schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    spans_udf = _make_scan_udf(tagger, lambda _, spans: spans, _SPANS_TYPE, schema)
    texts = documents.select(*id_and_text(key, text))
    return texts.select("doc_id", spans_udf("text").alias("spans"))


def redact_secrets(
    documents: DataFrame,
    tagger: ConditionalRandomField | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace each secret from ``find_secrets`` with ``PLACEHOLDER``, keeping all rows and columns.

    For assignments, only the value is redacted. Overlapping secrets merge into one placeholder.
    Null texts and texts without secrets are unchanged.
    """
    tagger = tagger or bootstrap_tagger(documents, text)
    redact_udf = _make_scan_udf(
        tagger, _redact_spans, pa.string(), "string", values_only=True
    )
    return documents.withColumn(text, redact_udf(text))


def _make_scan_udf(
    tagger: ConditionalRandomField,
    result_fn: Callable,
    arrow_type: pa.DataType,
    spark_type: str,
    values_only: bool = False,
) -> Callable[[str], Column]:
    """Build an Arrow UDF that scans each text and returns ``result_fn(text, spans)``."""

    @arrow_udf(spark_type)
    def scan(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(
                [
                    result_fn(*row)
                    for row in _scan(tagger, texts[batch_slice], values_only)
                ],
                arrow_type,
            )
            for batch_slice in slice_by_size(byte_lengths(texts), _MAX_BATCH_TEXT_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return scan


def _scan(
    tagger: ConditionalRandomField, column: pa.Array, values_only: bool
) -> Iterator[tuple[str | None, list[Span]]]:
    texts = column.to_pylist()
    candidate_mask = pc.match_substring_regex(column, _ANY_RULE_PATTERN).to_pylist()
    predictions = predict_spans(tagger, [text or "" for text in texts])
    for text, spans, is_candidate in zip(texts, predictions, candidate_mask):
        if is_candidate:
            rule_spans, is_covered = find_rule_spans(text, values_only), np.zeros(
                len(text), bool
            )
            for span in rule_spans:
                is_covered[span.start : span.end] = True
            extra_spans = [
                span for span in spans if not is_covered[span.start : span.end].all()
            ]
            spans = sorted([*rule_spans, *extra_spans], key=lambda span: span.start)
        yield text, spans


def _redact_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], PLACEHOLDER]
        cursor = max(cursor, span.end)
    return "".join([*segments, text[cursor:]]) if spans else text
