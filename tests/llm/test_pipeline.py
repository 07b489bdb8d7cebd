"""End-to-end tests for the corpus pipeline and the built-in queries."""

import hashlib
import inspect
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from runsieve.llm import queries
from runsieve.sources.scratch import materialize
from runsieve.sources.tables import read_table, create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_clean_rows, generate_text
from tests.support import assert_same_rows

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries
]

# Fake credential for testing.
SECRET = "9b1f04c7e2a85d369b1f04c7e2a85d36"


@pytest.fixture(scope="module")
def empty_corpus(spark, small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "embeddings", "labels", "pages"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_processes_previous_stage_output(spark, plain_ids):
    injected_rows = [
        (2000, generate_text(1).upper(), "en", "web"),
        (2001, generate_text(2001, 3000), "en", "web"),
        (2002, generate_text(2001, 3000) + " more", "en", "news"),
        (2003, f'{generate_text(2003)} token = "{SECRET}"', "en", "leaks"),
    ]
    rows = [*make_clean_rows(90), *injected_rows, *EDGE_CASE_ROWS]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    def count_ids(result) -> Counter:
        return Counter(row.doc_id for row in result)

    clean_ids = [*range(90), 2001, 2003, 1006, 1007, 1008, None, None, -5]
    assert count_ids(filtered) == Counter([*clean_ids, 2002, 1007, 1009])
    assert count_ids(deduplicated) == count_ids(redacted) == Counter(clean_ids)
    (changed,) = set(redacted) - set(deduplicated)
    assert changed.text.endswith('token = "[SECRET]"') and changed.n_chars == len(
        changed.text
    )
    assert set(mixed) < set(redacted) and count_ids(mixed)[2003] == 3
    assert count_ids(row for row in packed if row.start == 0) == count_ids(mixed)
    assert sum(row.length for row in packed) == sum(
        len(plain_ids(row.text)) + 1 for row in mixed
    )


def test_redaction_leaves_edge_case_rows_unchanged(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", lit(None).cast("bigint")
    )
    assert_same_rows(corpus_pipeline.redact(spark, docs, ""), docs.collect())


def test_digests_of_secrets_and_token_ids(spark, tmp_path, plain_ids):
    texts = [f"passwd: {SECRET}", None]
    documents(
        spark, [(n, text, "en", "web") for n, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spans = ["assign:0:40,hex:8:40", ""]
    digests = [hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in spans]
    expected_findings = [
        (0, 1, 0, 1, digests[0], spans[0]),
        (1, 0, 0, 0, digests[1], ""),
    ]
    assert_same_rows(queries.secret_findings(spark, str(tmp_path)), expected_findings)

    first, second = (np.array([*plain_ids(text), 2], "<u4") for text in texts)
    expected_stored = [
        (0, 0, len(first), zlib.crc32(first)),
        (1, len(first), 1, zlib.crc32(second)),
    ]
    assert_same_rows(queries.stored_token_ids(spark, str(tmp_path)), expected_stored)


def test_revisit_record_reports_referenced_payload_size_and_digest(spark, tmp_path):
    html = "é" * 500
    rows = [
        (1, "http://a", html),
        (2, "http://b", html),
        (2, "http://b", html),
        (3, None, None),
    ]
    pages = create_local_df(spark, rows, "page_id bigint, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    html_sha1, empty_sha1 = (
        hashlib.sha1(payload).hexdigest() for payload in (html.encode(), b"")
    )
    response = (2, 1000, html_sha1, "response", None)
    expected = [
        (1, 1000, html_sha1, "revisit", 2),
        response,
        response,
        (3, 0, empty_sha1, "response", None),
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
