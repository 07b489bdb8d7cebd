"""Validate the built-in queries on full tables against Python reference results and human labels."""

import zlib
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import pytest

from runsieve.llm import queries
from runsieve.llm.presets import URL_RULES
from tests.llm.corpus import words_in
from tests.llm.test_packing import reference_splits
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def documents(small_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{small_dir}/documents.parquet").set_index("doc_id")


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir, documents):
    groups = queries.near_duplicate_groups(spark, small_dir)
    expected = documents.text.map(
        lambda text: f"{reference_fingerprint(text) % 2**64:016x}"
    )
    assert_same_rows(groups.select("doc_id", "fingerprint"), expected.items())


def test_quality_verdicts_agree_with_held_out_labels(spark, small_dir):
    verdicts = (
        queries.quality_verdicts(spark, small_dir).where("NOT base_failed").toPandas()
    )
    labelled = verdicts.merge(pd.read_parquet(f"{small_dir}/labels.parquet"))
    assert labelled.kept[labelled.quality == 1].mean() >= 0.99
    assert labelled.kept[labelled.quality == 0].mean() <= 0.1


def test_url_verdicts_use_longest_matching_rule(spark, small_dir):
    expected = []
    for page in pd.read_parquet(f"{small_dir}/pages.parquet").itertuples():
        url = urlsplit(page.url)
        matches = {
            host + path: verdict
            for host, path, verdict in URL_RULES
            if f".{url.hostname}".endswith(f".{host}") and url.path.startswith(path)
        }
        rule = max(matches, key=len, default=None)
        expected.append(
            (page.page_id, url.hostname, url.path, rule, matches.get(rule, "allow"))
        )
    verdicts = queries.url_verdicts(spark, small_dir)
    assert_same_rows(verdicts.drop("bad_rate", "bad_rate_bound"), expected)


def test_mix_targets_match_capped_weighted_allocation(spark, small_dir, documents):
    sizes = documents.text.map(words_in).map(len).groupby(documents.source).sum()
    weights = pd.Series(np.resize([5, 2, 1], len(sizes)), sizes.index)
    targets = sizes.sum() * weights / weights.sum()
    while (over_cap := targets > 3 * sizes).any():
        weights[over_cap], excess = 0, (targets - 3 * sizes)[over_cap].sum()
        targets = targets.clip(upper=3 * sizes) + excess * weights / weights.sum()
    mix = queries.source_mix(spark, small_dir).select("source", "source_size", "target")
    assert_same_rows(mix.distinct(), zip(sizes.index, sizes, targets))


def test_packed_sequence_checksums_match_token_ids(
    spark, small_dir, documents, plain_ids
):
    tokens = documents.text.map(lambda text: np.array([*plain_ids(text), 1], "<u4"))
    expected = [
        (doc_id, start, size, zlib.crc32(ids[start : start + size]), len(ids), 0)
        for doc_id, ids in tokens.items()
        for start, size in reference_splits(len(ids), 2048)
    ]
    sequences = queries.packed_sequences(spark, small_dir)
    assert_same_rows(sequences.drop("sequence_id", "batch"), expected)
