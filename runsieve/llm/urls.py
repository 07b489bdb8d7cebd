"""Classify URLs with allow and block rules, falling back to host reputation.

Uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from runsieve.operators.joins import Lookup
from runsieve.sources.scratch import materialize

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "gov.uk net.au org.au org.uk".split()
)

_LEVELS = ("web", "suffix", "domain", "host")

# Prior strength as a page pseudo-count: minimum, default when it cannot be estimated, and maximum.
_WEAKEST, _UNKNOWN, _STRONGEST = 2.0, 10.0, 200.0


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds ``max_bad_rate`` at ``confidence``."""

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def host_reputation(
    outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Estimate each host's posterior bad-page rate from ``url`` and nullable ``is_bad`` columns.

    The model uses hierarchical beta priors: a host's prior is centred on its registered domain, the
    domain's on its suffix, and the suffix's on the global rate. A parent's rate excludes the child's
    own labels to avoid double counting. Each level's prior strength is estimated from the labels.

    Returns ``host, labelled, bad``, the posterior parameters ``alpha`` and ``beta``, the posterior
    mean ``bad_rate``, and ``bad_rate_bound``, the lower credible bound at ``settings.confidence``.
    """
    count_exprs = count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    host_counts = outcomes.groupBy(extract_host("url").alias("host")).agg(*count_exprs)
    hosts = materialize(
        host_counts.withColumns(_parent_domains(settings.two_label_suffixes))
    )
    sum_exprs = F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")

    posterior = hosts.groupBy("web").agg(*sum_exprs)
    posterior = posterior.selectExpr(
        "web", "bad + 1D AS alpha", "labelled - bad + 1D AS beta"
    )
    for parent_level, level in pairwise(_LEVELS):
        nodes = (
            hosts
            if level == "host"
            else hosts.groupBy(parent_level, level).agg(*sum_exprs)
        )
        parents = Lookup(
            posterior.select(parent_level, "alpha", "beta"), [parent_level]
        )
        # The effective prior strength is bounded by the level's strength and the parent's evidence.
        weight = f"1 / (1 + (alpha + beta - labelled) / {_estimate_prior_strength(nodes, parent_level)}D)"
        posterior = parents.join(nodes).selectExpr(
            level,
            "labelled",
            "bad",
            f"{weight} * (alpha - bad) + bad AS alpha",
            f"{weight} * (beta - (labelled - bad)) + labelled - bad AS beta",
        )
    lower_bound = _beta_quantile(col("alpha"), col("beta"), 1 - settings.confidence)
    return posterior.withColumns(
        {"bad_rate": expr("alpha / (alpha + beta)"), "bad_rate_bound": lower_bound}
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    outcomes: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Classify each page as ``page_id, host, path, rule, verdict, bad_rate, bad_rate_bound``.

    ``rules`` has columns ``host, path, verdict``. A rule matches its host and all subdomains when
    its path is a prefix of the page's path. The longest match wins, and ``block`` takes precedence
    over ``allow`` on ties. If no rule matches, the verdict uses the ``host_reputation`` estimated
    from ``outcomes``, where an unlabelled host inherits from its domain or suffix.

    A null URL, or one without ``://``, has an empty host and path. URLs are never truncated. Pages
    with null or duplicate ids each get a row, and outcomes are not deduplicated. Rules with a null
    host or verdict are ignored, and a null rule path matches every path. Empty ``pages`` gives an
    empty result. With empty ``outcomes``, pages are allowed unless a rule blocks them. Other columns
    are ignored.
    """
    urls = pages.select(col(key).alias("page_id"), col(url).alias("url"))
    observations = outcomes.select("url", "is_bad").union(urls.select("url", lit(None)))
    reputation = host_reputation(observations, settings)
    hosts = materialize(reputation.select("host", "bad_rate", "bad_rate_bound"))
    hosts_with_rules = hosts.join(_rules_by_host(hosts, rules), "host", "left")

    parsed_urls = urls.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    matching_rules = F.filter(
        "rules", lambda rule: col("path").startswith(rule["path"])
    )
    with_best_rule = (
        Lookup(hosts_with_rules, ["host"])
        .join(parsed_urls, "left")
        .withColumn("best", array_max(matching_rules))
    )
    reputation_verdict = when(col("bad_rate_bound") > settings.max_bad_rate, "block")
    return with_best_rule.select(
        *parsed_urls.columns,
        col("best.name").alias("rule"),
        coalesce("best.verdict", reputation_verdict, lit("allow")).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains as structs that sort by precedence."""
    valid_rules = rules.dropna(subset=["host", "verdict"]).fillna({"path": ""})
    rule_name = concat("host", "path")
    rule = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    rule_lookup = Lookup(
        valid_rules.select(col("host").alias("tail"), rule.alias("rule")), ["tail"]
    )
    max_depth = rule_lookup.rows.agg(F.max(size(split("tail", r"\.")))).first()[0] or 1
    suffixes = array(
        *[substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)]
    )
    candidates = hosts.select("host", explode(array_distinct(suffixes)).alias("tail"))
    return (
        rule_lookup.join(candidates)
        .groupBy("host")
        .agg(collect_set("rule").alias("rules"))
    )


def _parent_domains(two_label_suffixes: Sequence[str]) -> dict[str, Column]:
    """Build columns for the parent levels of ``host``, ignoring user info, port and trailing dot.

    An IP address is treated as its own domain.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?\z", "")
    is_ip_address = hostname.rlike(r"\A(\[.*\]|[\d.]*)\z")
    last_labels = {depth: substring_index(hostname, ".", -depth) for depth in (1, 2, 3)}
    has_two_label_suffix = last_labels[2].isin(list(two_label_suffixes))
    return {
        "web": lit(""),
        "suffix": when(is_ip_address, "")
        .when(has_two_label_suffix, last_labels[2])
        .otherwise(last_labels[1]),
        "domain": when(is_ip_address, concat(lit("@"), hostname))
        .when(has_two_label_suffix, last_labels[3])
        .otherwise(last_labels[2]),
    }


def _estimate_prior_strength(nodes: DataFrame, parent_level: str) -> float:
    """Estimate prior strength from sibling overdispersion (beta-binomial method of moments)."""
    sibling_stats = nodes.filter("labelled > 0").selectExpr(
        parent_level, "double(labelled) n", "double(bad) b"
    )
    sibling_stats = sibling_stats.groupBy(parent_level).agg(
        expr("sum(b * b / n) - pow(sum(b), 2) / sum(n) AS spread"),
        expr("sum(b) / sum(n) * (1 - sum(b) / sum(n)) AS variance"),
        expr("count(*) - 1 AS freedom"),
        expr("sum(n) - sum(n * n) / sum(n) AS reach"),
    )
    excess_variance, scale = sibling_stats.selectExpr(
        "sum(spread - freedom * variance)", "sum(variance * (reach - freedom))"
    ).first()
    if not scale or scale < 1e-9:
        return _UNKNOWN
    return (
        min(max(scale / excess_variance - 1, _WEAKEST), _STRONGEST)
        if excess_variance > 0
        else _STRONGEST
    )


def _beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta quantile using the Cornish-Fisher expansion up to the skewness term."""
    z = NormalDist().inv_cdf(probability)
    total = alpha + beta
    stddev = sqrt(F.abs(alpha * beta) / (total + 1)) / total
    skew_correction = (beta - alpha) / (total * (total + 2)) * ((z * z - 1) / 3)
    return greatest(
        least(alpha / total + z * stddev + skew_correction, alpha / total), lit(0.0)
    )
