import re

import numpy as np
import pytest

from runsieve.llm.presets import URL_RULES
from runsieve.llm.urls import host_reputation, classify_urls
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, get_physical_plan

OUTCOME_SCHEMA = "url string, is_bad boolean"
LONG_HOST = "a." * 5000 + "org"

# Synthetic URLs with their expected host, path, rule and verdict.
CASES = [
    (
        "https://A.Example.ORG/es/x?q",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    (
        "https://example.org/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org?to=http://b.com/de/", "example.org", "", None, "allow"),
    ("http://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
    ("http://spam.com/fr/", "spam.com", "/fr/", "com/fr/", "allow"),
    ("http://spam.com/en/", "spam.com", "/en/", None, "block"),
    ("http://new.farm.co.uk:8080/", "new.farm.co.uk:8080", "/", None, "block"),
    ("http://new.co.uk/", "new.co.uk", "/", None, "allow"),
    ("http://unlucky.good0.com/", "unlucky.good0.com", "/", None, "allow"),
    (f"http://{LONG_HOST}/", LONG_HOST, "/", "org/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_rules_then_falls_back_to_host_reputation(spark, split_everything):
    outcomes = [
        *[("http://spam.com/", True)] * 60,
        *[(f"http://h{n % 10}.farm.co.uk/", True) for n in range(60)],
        *[(f"http://h{n % 4}.good{n % 5}.com/", n % 19 == 0) for n in range(400)],
        *[(f"http://good{n % 5}.co.uk/", False) for n in range(200)],
        ("http://unlucky.good0.com/", True),
        (None, None),
    ]
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    pages = create_local_df(
        spark,
        [(page_id, case[0]) for page_id, case in cases],
        "page_id long, url string",
    )
    rules = [
        *URL_RULES,
        ("com", "/de/", "allow"),
        (None, "/", "block"),
        ("org", "/", None),
    ]
    verdicts = classify_urls(
        with_clashing_columns(pages),
        create_local_df(spark, rules, "host string, path string, verdict string"),
        create_local_df(spark, outcomes, OUTCOME_SCHEMA),
    )
    assert_same_rows(
        verdicts.select(verdicts.columns[:5]),
        [(page_id, *case[1:]) for page_id, case in cases],
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts)
    )


def test_shrinkage_reduces_mse_and_lower_bound_matches_posterior_quantile(spark):
    rng = np.random.default_rng(0)
    true_rates = {
        f"h{n}.d{n % 4}.com": rng.beta(2 + n % 4, 10 - n % 4) for n in range(400)
    }
    pages = [
        (f"http://{host}", rng.random() < true_rates[host])
        for host in true_rates
        for _ in range(12)
    ]
    hosts = host_reputation(create_local_df(spark, pages, OUTCOME_SCHEMA)).collect()

    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.host]) ** 2 for row in hosts]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.host]) ** 2 for row in hosts])
        < 0.65 * raw_mse
    )
    assert (
        0.91
        < np.mean([true_rates[row.host] > row.bad_rate_bound for row in hosts])
        < 0.99
    )
    for row in hosts[:20]:
        assert row.alpha + row.beta - row.labelled == pytest.approx(12, rel=0.35)
        quantile = np.quantile(rng.beta(row.alpha, row.beta, 50_000), 0.05)
        assert row.bad_rate_bound == pytest.approx(quantile, abs=0.01)
