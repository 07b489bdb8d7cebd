"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import tracemalloc

import numpy as np
import pytest

from runsieve.llm import crf
from runsieve.llm.queries import secret_findings
from runsieve.llm.secret_examples import inject_synthetic_values
from runsieve.llm.secret_features import Tokens
from runsieve.llm.secret_scan import (
    bootstrap_tagger,
    find_secrets,
    redact_secrets,
    find_rule_spans,
    predict_spans,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_clean_rows, generate_text
from tests.support import assert_same_rows

HEX_SECRET = "0f3a9c17be42d8650f3a9c17be42d865"
AWS_ACCESS_KEY = "AKIA" + "Q7X2" * 4
HIGH_ENTROPY_TOKEN = "zT4kQ9vLp2Xw8RbN3mYc7HdJ5sGa"


@pytest.fixture(scope="module")
def tagger(spark) -> crf.ConditionalRandomField:
    return bootstrap_tagger(documents(spark, [*make_clean_rows(60), *EDGE_CASE_ROWS]))


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🙂 API_Key' = 'abcd.-=_'", [("assign", 2, 22)]),
        ("password=1234567", []),
        ("token=token:abcdefgh", []),
        ("token\t= abcdefgh", []),
        ("ſecret=abcdefgh", []),
        (f"secret:{HEX_SECRET}", [("assign", 0, 39), ("hex", 7, 39)]),
        (f"x{HEX_SECRET[1:]} {HEX_SECRET.upper()}", []),
        (f"{AWS_ACCESS_KEY[:15]} {AWS_ACCESS_KEY[:16]}", [("access", 16, 32)]),
    ],
)
def test_find_rule_spans(text, spans):
    assert find_rule_spans(text) == spans


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tags = np.array([0, 1, 2, 2, 1, 0, 0, 1, 1, 2])
    lengths = np.array([4, 1, 5])
    loss = crf.NegativeLogLikelihood(
        list(rng.integers(0, 3, (2, 10))), tags, lengths, 0.3
    )
    weights, direction = rng.normal(size=(2, *loss.shape))
    delta = loss(weights + 1e-6 * direction)[0] - loss(weights - 1e-6 * direction)[0]
    assert delta / 2e-6 == pytest.approx(np.vdot(loss(weights)[1], direction), rel=1e-6)


def test_exact_span_precision_and_recall_on_held_out_secrets(tagger):
    rng = random.Random(99)
    examples = [
        inject_synthetic_values(generate_text(500 + n), 4, rng) for n in range(300)
    ]
    predicted = predict_spans(tagger, [example.text for example in examples])
    actual = {
        (n, span.start, span.end) for n, spans in enumerate(predicted) for span in spans
    }
    expected = {
        (n, *span) for n, example in enumerate(examples) for span in example.spans
    }
    assert len(actual & expected) >= 0.93 * max(len(actual), len(expected))
    assert predicted[:20] == [
        predict_spans(tagger, [example.text])[0] for example in examples[:20]
    ]


def test_short_values_are_classified_by_context(tagger):
    texts = [
        f"{generate_text(1, 30)} {name} = Falcon42river {generate_text(2, 30)}"
        for name in ("pwd", "user")
    ]
    assert [len(spans) for spans in predict_spans(tagger, texts)] == [1, 0]


def test_chunked_features_match_full_text_features():
    chunks = [f"{generate_text(1, 300)}\n", "a = b;\nc: d\n"]
    counts = sum(Tokens([chunk]).tallies() for chunk in chunks)
    chunked_features = np.hstack([Tokens([chunk]).features(counts) for chunk in chunks])
    assert np.array_equal(chunked_features, Tokens(["".join(chunks)]).features())


def test_chunked_decoding_finds_same_spans_with_less_memory(tagger):
    rng = random.Random(7)
    parts = [inject_synthetic_values(generate_text(n), 2, rng).text for n in range(300)]
    texts = ["", "\n".join([*parts, " é🙂", "\n" * 20_000, parts[0]]), parts[1]]

    def profile_decoding(chunk_chars: int) -> tuple[list, int]:
        tracemalloc.start()
        try:
            return (
                predict_spans(tagger, texts, chunk_chars),
                tracemalloc.get_traced_memory()[1],
            )
        finally:
            tracemalloc.stop()

    (baseline, baseline_peak), (chunked, chunked_peak) = profile_decoding(
        10**9
    ), profile_decoding(5000)
    assert len(baseline[1]) > 100 and chunked == baseline
    assert chunked_peak < baseline_peak / 5


def test_finds_and_redacts_secrets_at_end_of_long_texts(spark, tagger):
    prefix = generate_text(3, 200_000) + " é🙂 "
    secret_rows = [
        (1, f'{prefix}token = "{HEX_SECRET}"', "en", "web"),
        (
            2,
            f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}\nand {AWS_ACCESS_KEY}.",
            "en",
            "web",
        ),
    ]
    df = documents(spark, [*secret_rows, *EDGE_CASE_ROWS])
    start = len(prefix) + 9
    expected = [
        (1, [("assign", len(prefix), start + 32), ("hex", start, start + 32)]),
        (2, [("crf", 22, 50), ("access", 55, 75)]),
    ]
    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(df, tagger).collect()
    ]
    assert_same_rows(actual, [*expected, *((row[0], []) for row in EDGE_CASE_ROWS)])

    redacted_df = redact_secrets(df, tagger)
    texts = [
        (1, f'{prefix}token = "[SECRET]"'),
        (2, "Authorization: Bearer [SECRET]\nand [SECRET]."),
    ]
    assert redacted_df.columns == df.columns
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [*texts, *(row[:2] for row in EDGE_CASE_ROWS)],
    )


def test_findings_digest_uses_full_match_spans(spark, tmp_path):
    secret_row = (
        1,
        f"🙂 Token: '{HEX_SECRET}' {AWS_ACCESS_KEY} passwd=short",
        "en",
        "web",
    )
    documents(spark, [secret_row, (2, None, "en", "web")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    serialized_spans = b"assign:2:42,hex:10:42,access:44:64"
    assert_same_rows(
        secret_findings(spark, str(tmp_path)).drop("spans"),
        [
            (1, 1, 1, 1, hashlib.sha256(serialized_spans).hexdigest()),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest()),
        ],
    )
