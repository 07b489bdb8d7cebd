"""DuckDB SQL fragments shared by the reference queries.

They define expected results as simply as possible and are not optimised for scale. Thresholds are
hard-coded rather than imported, so a bug in the library cannot propagate to the reference SQL.
"""

KEY_METRICS = "cost_usd, accuracy, training_hours, dataset_size"

RUN_COLUMNS = """run_id, run_timestamp, model_name, framework, dataset_size, training_hours,
    gpu_memory_gb, accuracy, loss, num_epochs, learning_rate, batch_size, cost_usd"""

SERIES = "PARTITION BY model_name ORDER BY run_timestamp NULLS LAST, run_id"

RULE_VIOLATIONS = """list_filter([
    if(accuracy >= 0.999, 'perfect_accuracy', NULL),
    if(accuracy < 0, 'negative_accuracy', NULL),
    if(dataset_size < 100, 'tiny_dataset', NULL),
    if(cost_usd > 1500, 'high_cost', NULL),
    if(training_hours > 100, 'long_training', NULL)
], lambda name: name IS NOT NULL)"""

LIKELY_CAUSE = """coalesce(
    if(accuracy < 0, 'logging_bug', NULL),
    if(accuracy >= 0.999 AND loss < 0.01, 'data_leakage', NULL),
    if(cost_usd > 1500, 'runaway_cost', NULL),
    if(training_hours > 100, 'long_training', NULL),
    if(dataset_size < 100, 'tiny_dataset', NULL)
)"""


def finite(expr: str) -> str:
    return f"if(isfinite({expr}), {expr}, NULL)"


def valid_time(expr: str) -> str:
    timestamp = f"try_cast({expr} AS TIMESTAMP)"
    return f"if(length({expr}) = 19 AND CAST({timestamp} AS VARCHAR) = {expr}, {timestamp}, NULL)"


def cleaned_runs(source: str) -> str:
    """Null out non-finite values and add run time, month, rule violations and likely cause."""
    double_cols = ("training_hours", "accuracy", "loss", "learning_rate", "cost_usd")
    return f"""(
        SELECT *,
               coalesce(strftime(run_time, '%Y-%m'), 'unknown') AS run_month,
               {RULE_VIOLATIONS} AS broken_rules,
               {LIKELY_CAUSE} AS likely_cause
        FROM (
            SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in double_cols)}),
                   {valid_time("run_timestamp")} AS run_time
            FROM {source}
        )
    )"""


ALL_ROWS = cleaned_runs("training_runs")
DISTINCT_RUNS = cleaned_runs("(SELECT DISTINCT * FROM training_runs)")


def unpivot_metrics(source: str, metrics: str = KEY_METRICS) -> str:
    """Unpivot to one row per source row and metric, with a nullable ``metric_value``."""
    metric_names = metrics.split(", ")
    return f"""(
        SELECT *, unnest({metric_names}) AS metric, unnest([{metrics}]::DOUBLE[]) AS metric_value
        FROM {source}
    )"""


def moments(expr: str = "metric_value") -> str:
    return f"""count({expr}) AS cnt, avg({expr}) AS mean, stddev_samp({expr}) AS stddev,
        min({expr}) AS min_val, max({expr}) AS max_val"""


def with_statistics(source: str, history: str | None = None, by: str = "0") -> str:
    """Add ``<metric>_stats`` structs computed over ``history``, which defaults to ``source``."""
    structs = ", ".join(
        f"{statistics(m)} AS {m}_stats" for m in KEY_METRICS.split(", ")
    )
    return f"""(
        SELECT * FROM (SELECT *, {by} AS scope FROM {source})
        JOIN (SELECT {by} AS scope, {structs} FROM {history or source} GROUP BY ALL) USING (scope)
    )"""


def statistics(metric: str) -> str:
    q1, q3 = (f"quantile_disc({metric}::DOUBLE, {p})" for p in (0.25, 0.75))
    return f"""{{
        mean: avg({metric}),
        spread: if(min({metric}) < max({metric}), stddev_samp({metric}), NULL),
        fences: [{q1} - 1.5 * ({q3} - {q1}), {q3} + 1.5 * ({q3} - {q1})],
        tails: quantile_disc({metric}::DOUBLE, [0.01, 0.99])
    }}"""


def zscore(metric: str) -> str:
    return f"abs({metric} - {metric}_stats.mean) / {metric}_stats.spread"


def outside_limits(metric: str, bounds_field: str) -> str:
    """Build a non-null predicate testing if the metric is outside its ``fences`` or ``tails``."""
    bounds = f"{metric}_stats.{bounds_field}"
    return f"coalesce({metric} NOT BETWEEN {bounds}[1] AND {bounds}[2], false)"


def scored_runs(source: str, history: str | None = None, by: str = "0") -> str:
    """Add ``signals`` and ``outlier_score`` columns to cleaned runs."""
    return f"""(
        SELECT *,
               list_filter([
                   if({zscore("cost_usd")} > 3, 'cost_z', NULL),
                   if({zscore("accuracy")} > 3, 'accuracy_z', NULL),
                   if({zscore("training_hours")} > 3, 'hours_z', NULL),
                   if(cost_usd > cost_usd_stats.fences[2], 'cost_fence', NULL),
                   if(training_hours > training_hours_stats.fences[2], 'hours_fence', NULL)
               ], lambda name: name IS NOT NULL) || broken_rules AS signals,
               len(signals)::INT AS outlier_score
        FROM {with_statistics(source, history, by)}
    )"""


EVALUATIONS = f"""(
    SELECT DISTINCT * EXCLUDE (metrics, tag_list),
           {finite("metrics.accuracy")} AS accuracy, {finite("metrics.loss")} AS loss
    FROM model_metrics
)"""

VERDICTS = """(
    SELECT run_id, verdict, verdict <> 'normal' AS is_fault
    FROM run_reviews WHERE verdict IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

CORRECTED_RUNS = f"""(
    WITH latest AS (
        SELECT * FROM run_corrections WHERE change_kind IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT {RUN_COLUMNS}, change_id AS last_change_id FROM latest WHERE change_kind = 'upsert'
    UNION ALL
    SELECT DISTINCT {RUN_COLUMNS}, NULL FROM training_runs ANTI JOIN latest USING (run_id)
)"""


def _int_field(position: int) -> str:
    field = f"fields[{position}]"
    return (
        f"if(regexp_full_match({field}, '[+-]?[0-9]+'), try_cast({field} AS INT), NULL)"
    )


def _double_field(position: int) -> str:
    field = f"fields[{position}]"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    number = finite(f"try_cast({field} AS DOUBLE)")
    return f"if(regexp_full_match({field}, '{pattern}'), {number}, NULL)"


PARSED_LINES = rf"""(
    SELECT *,
           nullif(fields[1], '') AS run_id,
           nullif(fields[2], '') AS run_timestamp,
           nullif(fields[3], '') AS model_name,
           nullif(fields[4], '') AS framework,
           {_int_field(5)} AS dataset_size,
           {_double_field(6)} AS training_hours,
           {_int_field(7)} AS gpu_memory_gb,
           {_double_field(8)} AS accuracy,
           {_double_field(9)} AS loss,
           {_int_field(10)} AS num_epochs,
           {_double_field(11)} AS learning_rate,
           {_int_field(12)} AS batch_size,
           {_double_field(13)} AS cost_usd
    FROM (
        SELECT *, string_split(regexp_replace(line_text, '\r$', ''), ',') AS fields
        FROM run_csv_lines
        QUALIFY line_no > min(line_no) OVER (PARTITION BY file_id)
            AND NOT regexp_full_match(line_text, ' *\r?')
    )
)"""
