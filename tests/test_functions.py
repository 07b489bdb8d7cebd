import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from runsieve.functions.algebra import solve
from runsieve.functions.logic import (
    all_matches,
    all_of,
    any_of,
    count_true,
    first_match,
    yes_no,
)
from runsieve.functions.numeric import (
    as_fraction,
    finite_or_null,
    quantile_name,
    sample_stddev,
)
from runsieve.functions.parsing import parse_field
from runsieve.functions.times import (
    epoch_seconds,
    month_of,
    parse_time,
    quarter_of,
    week_start,
)
from runsieve.sources.tables import create_local_df
from tests.support import create_values_df


def evaluate_expression(spark, expression, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def test_null_conditions_are_never_true(spark):
    true_col = lit(True)
    false_col = lit(False)
    null_col = lit(None).cast("boolean")
    cases = {"a": null_col, "b": true_col, "c": false_col, "d": true_col}
    result_df = spark.range(1).select(
        any_of([null_col, true_col]),
        all_of([null_col, false_col]),
        count_true(cases.values()),
        first_match(cases),
        first_match({"a": null_col}),
        all_matches(cases),
        yes_no(null_col),
    )
    assert tuple(result_df.first()) == (True, False, 2, "b", None, ["b", "d"], "no")


def test_non_finite_values_become_null(spark):
    df = create_values_df(spark, [1.5, -1.7e308, math.nan, math.inf, -math.inf, None])
    assert [x for (x,) in df.select(finite_or_null("x")).collect()] == [
        1.5,
        -1.7e308,
    ] + [None] * 4


def test_stddev_of_constant_column_is_zero_across_partitions(spark):
    df = create_values_df(spark, [0.1] * 1000).repartition(7)
    assert df.agg(sample_stddev("x")).first()[0] == 0.0


def test_probabilities_are_treated_as_exact_decimals():
    assert math.ceil(as_fraction(0.07) * 100) == 7
    assert [quantile_name(p) for p in (0.01, 0.07, 0.5, 0.999)] == [
        "p01",
        "p07",
        "p50",
        "p99_9",
    ]
    with pytest.raises(ValueError):
        as_fraction(25)


@pytest.mark.parametrize(
    ("kind", "good", "bad"),
    [
        ("string", {" a ": " a "}, [""]),
        (
            "int",
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            ["", "2147483648", "1.0", " 7", "7\n"],
        ),
        (
            "double",
            {"1e-05": 1e-5, "7.": 7.0, "-.5": -0.5},
            ["NaN", "inf", "1e400", "1d", "0x1p3", "."],
        ),
    ],
)
def test_fields_are_parsed_strictly(spark, kind, good, bad):
    expected = good | dict.fromkeys(bad)
    assert (
        evaluate_expression(spark, parse_field(col("text"), kind), expected) == expected
    )


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00\n",
        "2025-01-01",
        None,
    ]
    expected = dict.fromkeys(invalid) | {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)
    }
    assert evaluate_expression(spark, parse_time("text"), expected) == expected


def test_timestamp_in_session_time_zone_dst_gap_is_valid(spark):
    timestamp = parse_time("text")
    month = month_of("text")
    parts = struct(
        month,
        quarter_of(month),
        week_start(timestamp),
        epoch_seconds(timestamp) % 86400,
    )
    assert evaluate_expression(spark, parts, ["2025-03-09 02:30:00", "soon"]) == {
        "2025-03-09 02:30:00": ("2025-03", "2025-Q1", date(2025, 3, 3), 9000),
        "soon": ("unknown", None, None, None),
    }


def test_solves_small_linear_systems_and_returns_null_if_singular(spark):
    def collect_solution(matrix, rhs):
        columns = solve(
            [[lit(x) for x in row] for row in matrix], [lit(x) for x in rhs]
        )
        return list(spark.range(1).select(columns).first())

    matrix = [[4.0, 1.0, -2.0], [0.5, 3.0, 1.0], [2.0, -1.0, 5.0]]
    rhs = [1.0, 2.0, 3.0]
    assert collect_solution(matrix, rhs) == pytest.approx(np.linalg.solve(matrix, rhs))
    assert collect_solution([[1.0, 2.0], [2.0, 4.0]], [1.0, 1.0]) == [None, None]
