import re
from collections import Counter

import numpy as np
import pytest

from runsieve.llm import robust
from runsieve.llm.quality import assess_quality, text_statistics
from runsieve.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_clean_rows,
    generate_text,
    words_in,
)
from tests.support import assert_same_rows, get_physical_plan

# Deliberately degraded texts that pass both fixed rules. The last is the only row in its source.
LOW_QUALITY_ROWS = [
    (3000, " | ".join(words_in(generate_text(1))), "en", "web"),
    (3001, generate_text(2).upper(), "en", "web"),
    (3002, "### ".join(words_in(generate_text(3))), "en", "books"),
    (3003, " ".join(word * 5 for word in words_in(generate_text(4))), "en", "web"),
    (3004, generate_text(5).upper(), "en", "tiny"),
]
REPETITIVE_ROWS = [
    (4000, "a a a a a a", "en", "web"),
    (4001, "a b c d e x a b c d e y a b c d E", "en", "web"),
    (4002, "ab c d e f a bc d e f", "en", "web"),
    (4003, "line\nline\n \n \nline\r\nline\r\n\n", "en", "web"),
    (4004, f"v w x y z {generate_text(9, 40)} v w x y z", "en", "web"),
    (4005, f"v w x y z {generate_text(9, 39)} v w x y z", "en", "web"),
]


def reference_statistics(text: str | None) -> tuple:
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeats = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols, failed = re.findall("[#*$%&|<>]", text or ""), len(words) < max(
        10, 5 * repeats
    )
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        duplicate_lines,
        repeats,
        failed,
    )


def test_rejects_low_quality_and_keeps_clean_documents(spark):
    # Duplicates of one low-quality text outnumber the clean documents in the same source.
    duplicate_rows = [(5000 + n, *LOW_QUALITY_ROWS[0][1:]) for n in range(200)]
    rows = [
        *make_clean_rows(200),
        *LOW_QUALITY_ROWS,
        *REPETITIVE_ROWS,
        *EDGE_CASE_ROWS,
        *duplicate_rows,
    ]
    verdicts = assess_quality(documents(spark, rows)).collect()

    stats = [(*row[:6], row.base_failed) for row in verdicts]
    assert_same_rows(stats, [(row[0], *reference_statistics(row[1])) for row in rows])
    assert not any(row.kept for row in verdicts if row.base_failed)
    outliers = {row.doc_id for row in verdicts if not row.base_failed and not row.kept}
    assert outliers == {row[0] for row in [*LOW_QUALITY_ROWS, *duplicate_rows]}
    assert all(row.distance is None for row in verdicts if row.doc_id == 1005)


def test_text_statistics_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        text_statistics(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_robust_fit_converges_despite_20_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, -2], covariance, 1600)
    points = np.vstack([inliers, rng.normal([9, -8], 0.3, (400, 2))])
    rows = [
        *(("large", x) for x in points.tolist()),
        *[("tied", [1.0, 2.0])] * 40,
        ("few", [0, 0]),
    ]
    df = create_local_df(spark, rows, "group string, x array<double>")
    fits = {row.group: row for row in robust.fit_groups(df, [0.01, 0.01]).collect()}

    assert fits.keys() == {"large", "tied"}
    assert fits["tied"].precision == pytest.approx([1e4, 0, 0, 1e4], abs=1e-3)
    centre = np.array(fits["large"].centre)
    precision = np.reshape(fits["large"].precision, (2, 2))
    assert centre == pytest.approx([5, -2], abs=0.1)
    distances = np.einsum("ni,ij,nj->n", points - centre, precision, points - centre)
    nearest = points[np.argsort(distances)[:1500]]
    consistency = 0.75 / robust.chi_square_cdf(robust.chi_square_quantile(0.75, 2), 4)
    assert centre == pytest.approx(nearest.mean(axis=0), abs=0.01)
    assert np.linalg.inv(precision) == pytest.approx(
        consistency * np.cov(nearest.T), rel=0.03
    )


def test_chi_square_quantiles_match_reference_values():
    assert robust.chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert robust.chi_square_quantile(0.999, 6) == pytest.approx(22.458, abs=1e-3)
