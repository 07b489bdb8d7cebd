"""Filter out documents whose text statistics are outliers for their language and source.

Implemented entirely with built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from runsieve.functions.logic import is_true
from runsieve.functions.parsing import prevent_inlining
from runsieve.llm import robust
from runsieve.llm.text import (
    WORD_PATTERN,
    wrap_rows_in_struct,
    id_and_text,
    split_words,
)
from runsieve.operators.joins import Lookup
from runsieve.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each feature expression to its minimum scale. The log and arcsine square root transforms
# stabilize the variance, and the pseudo-counts smooth the ratios for short texts.
FEATURES = {
    "ln(n_words + 1)": 1.0,
    "ln((word_chars + 150) / (n_words + 30))": 0.06,
    "asin(sqrt(n_symbols / (word_chars + 150)))": 0.03,
    "asin(sqrt(n_capitals / (word_chars + 150)))": 0.06,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.11,
    "asin(sqrt(n_repeat_words / (n_words + 30)))": 0.12,
}

_WINDOW_COUNT = f"greatest(size(hashes) - {WINDOW_WORDS - 1}, 0)"
_POSITION_EXPR = "int(key & 2147483647)"
_WINDOW_AT_POSITION = ", ".join(
    f"words[{_POSITION_EXPR} + {n}]" for n in range(WINDOW_WORDS)
)

# Find repeated word windows (n-grams) within each row. Most texts have no duplicate window hashes
# and need no further work. For the rest, each window's hash (high bits) and position (low bits) are
# packed into one key. A numeric sort makes candidates adjacent, and only they are compared as text.
_REPEAT_SEARCH = {
    "hashes": "transform(words, word -> xxhash64(word))",
    "windows": reduce(
        "zip_with({}, {}, (so_far, next) -> shiftleft(so_far, 3) ^ next)".format,
        (
            f"slice(hashes, {start + 1}, {_WINDOW_COUNT})"
            for start in range(WINDOW_WORDS)
        ),
    ),
    "doubtful": "IF(size(array_distinct(windows)) < size(windows), windows, array())",
    "keys": "sort_array(transform(doubtful, (h, i) -> coalesce(shiftleft(h, 31) | i, 0)))",
    "suspects": f"""sort_array(transform(
        filter(keys, (key, n) -> shiftright(key ^ get(keys, n - 1), 31) = 0
                              OR shiftright(key ^ get(keys, n + 1), 31) = 0),
        key -> struct(concat_ws(' ', {_WINDOW_AT_POSITION}) AS text, {_POSITION_EXPR} AS i)))""",
    "repeats": """filter(
        suspects, (w, n) -> w.text IN (get(suspects, n - 1).text, get(suspects, n + 1).text))""",
}


@dataclass(frozen=True)
class QualityRules:
    """Length and repetition thresholds, plus outlier detection settings for documents that pass.

    Peer groups are defined by the ``by`` columns. A group with fewer than ``min_peers`` distinct
    feature vectors falls back to a coarser group on the leading columns, such as language alone. If
    that is still too small for an estimate, its documents are kept. ``tail`` is the fraction of a
    multivariate normal distribution that would be rejected.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    by: Sequence[str] = ("lang", "source")
    min_peers: int = 30
    support: float = 0.75
    tail: float = 1e-5


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the ``STATISTICS`` columns."""
    other_cols = [name for name in texts.columns if name != "text"]
    parsed_cols = prevent_inlining(
        split_words("text").alias("words"),
        F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count("text", lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_count("text", lit(r"\p{Lu}")).alias("n_capitals"),
    )
    parsed = texts.select(*other_cols, parsed_cols)
    for name, expr in _REPEAT_SEARCH.items():
        parsed = parsed.select("*", prevent_inlining(F.expr(expr).alias(name)))
    repeat_positions = (
        f"transform(repeats, w -> sequence(w.i, w.i + {WINDOW_WORDS - 1}))"
    )
    stats = parsed.withColumns(
        {
            "n_words": size("words"),
            "word_chars": length(concat_ws("", "words")),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": size(array_distinct(flatten(F.expr(repeat_positions)))),
        }
    )
    return stats.select(*other_cols, *[col(name).cast("bigint") for name in STATISTICS])


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Evaluate each document against the quality rules.

    Returns one row per input row: ``doc_id``, the ``STATISTICS``, ``base_failed, kept, distance``.

    ``distance`` is the Mahalanobis distance of the document's ``FEATURES`` under its peer group's
    minimum covariance determinant estimate, or null if the group is too small. Feature vectors are
    deduplicated before fitting, so heavily duplicated documents cannot dominate the estimate.

    A null or empty text has no words and fails. Long texts are not truncated. A null language or
    source forms its own group, null ids are preserved, and duplicate rows get the same result.
    Empty input returns an empty result; other columns are ignored.
    """
    assessed = _assess(
        documents.select(*id_and_text(id_col, text_col), _peer_group_keys(rules)), rules
    )
    return assessed.select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns.

    Rows that share an id, including a null id, are each evaluated on their own text and group.
    """
    wrapped = wrap_rows_in_struct(
        documents, *id_and_text(id_col, text_col), _peer_group_keys(rules)
    )
    wrapped = wrapped.withColumn("content", xxhash64("text", "groups"))
    join_keys = ["doc_id", "content"]
    assessed = _assess(wrapped.drop("row"), rules)
    rejected = Lookup(
        assessed.filter("NOT kept").select(join_keys).distinct(), join_keys
    )
    return rejected.join(wrapped, "left_anti", keys=assessed).select("row.*")


def _peer_group_keys(rules: QualityRules) -> Column:
    """Build an array of a document's peer group keys, most specific first."""
    values = array(*[col(name).cast("string") for name in rules.by] or [lit("")])
    depths = range(max(len(rules.by), 1), 0, -1)
    return array(*[to_json(F.slice(values, 1, depth)) for depth in depths]).alias(
        "groups"
    )


def _assess(texts: DataFrame, rules: QualityRules) -> DataFrame:
    is_repetitive = f"100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = materialize(text_statistics(texts)).withColumns(
        {
            "base_failed": F.expr(f"n_words < {rules.min_words} OR {is_repetitive}"),
            "x": F.expr(f"array({', '.join(FEATURES)})"),
            "own_group": col("groups")[0],
        }
    )
    vectors = materialize(
        features.filter("NOT base_failed").select("groups", "x").distinct()
    )
    points = vectors.select(explode("groups").alias("group"), "x")
    estimates = robust.fit_groups(points, list(FEATURES.values()), rules.support)

    candidates = features.select(
        "own_group", posexplode("groups").alias("width", "group")
    ).distinct()
    sort_key = F.expr(f"struct(greatest({rules.min_peers} - size, 0), width)")
    best_estimate = min_by(struct("centre", "precision"), sort_key).alias("estimate")
    group_estimates = (
        Lookup(estimates, ["group"])
        .join(candidates)
        .groupBy("own_group")
        .agg(best_estimate)
    )
    joined = Lookup(
        group_estimates.select("own_group", "estimate.*"), ["own_group"]
    ).join(features, "left")

    threshold = robust.chi_square_quantile(1 - rules.tail, len(FEATURES)) ** 0.5
    scored = joined.withColumn("distance", sqrt(robust.squared_distance(len(FEATURES))))
    return scored.withColumn(
        "kept", ~col("base_failed") & ~is_true(col("distance") > threshold)
    )
