"""Check built-in queries against equivalent SQL on typical and edge-case data.

Also check each query's row count on empty tables.
"""

import re

import pytest

from runsieve.plans.registry import QUERIES, equivalent_sql
from tests.support import assert_matches_sql, get_physical_plan

WITH_SQL = [name for name in QUERIES if equivalent_sql(name)]

# These queries return a fixed number of rows, even when there are no runs.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_quartiles": 4,
    "profile_median": 4,
    "baseline_stats": 4,
    "sigma_clipped_baseline": 4,
    "exact_quantiles": 45,
    "column_quality": 13,
    "score_threshold_sweep": 9,
    "signal_weights": 11,
    "stored_report_previews": 4,
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_equivalent_sql(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, equivalent_sql(name), small_dir)


@pytest.mark.usefixtures("split_everything")
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_equivalent_sql_on_edge_cases_with_all_groups_split(
    spark, awkward_dir, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), equivalent_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
