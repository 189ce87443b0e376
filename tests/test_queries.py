"""Compare queries with their reference SQL in DuckDB, and test those without SQL on edge case inputs."""

import math

import pytest

from spoolwatch.queries.catalogue import all_queries, all_statements
from tests import awkward
from tests.builders import line, make_reading, write_tables
from tests.comparison import assert_matches_sql, to_tuples

QUERIES = all_queries()
STATEMENTS = all_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).count() == 0


@pytest.mark.parametrize(
    "name",
    [
        "operating_regime_clusters",
        "sensor_principal_components",
        "remaining_life_model",
    ],
)
def test_model_output_is_finite_for_extreme_values(spark, tmp_path, name):
    tables = awkward.generate_tables()
    tables["silver_readings"] += [
        make_reading(op_setting_2=value) for value in (1.7e308, -1.7e308)
    ]
    extreme_lines = [
        line(1, 2**31 - 1),
        line(2, 70, sensor_3=1.7e308),
        line(2, 71, sensor_3=-1.7e308),
    ]
    tables["raw_lines"] += [
        {"file_id": -3, "line_no": 10**6 + n, "line": text}
        for n, text in enumerate(extreme_lines)
    ]
    rows = to_tuples(QUERIES[name](spark, write_tables(tmp_path, **tables)))
    assert rows and all(
        math.isfinite(value) for row in rows for value in row if value is not None
    )
