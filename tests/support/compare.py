"""Compare Spark results with Python values and with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tollbook.definitions import load_reference_sql
from tollbook.sources.schemas import FEED_SCHEMAS

# Rank columns and the amounts they are ordered by. Nearly equal amounts may swap ranks.
RANK_COLUMNS = {"row_id", "fee_rank", "cumulative_share"}
RANK_ORDER_COLUMNS = {"fee_eth", "fee_per_contract"}


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_nulls_first_key,
    )


def run_sql(statement, data_dir):
    """Run a statement in DuckDB over the feeds in ``data_dir`` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for feed in FEED_SCHEMAS:
            path = Path(data_dir, f"{feed}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {feed} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(statement))


def get_reference_rows(name, data_dir):
    """Run the reference SQL ``name`` and return its rows as dicts."""
    return run_sql(load_reference_sql(name), data_dir).to_pylist()


def assert_matches_reference(df, name, data_dir):
    """Assert that the DataFrame has the same schema and rows as the reference SQL ``name``."""
    assert_same_table(df.toArrow(), run_sql(load_reference_sql(name), data_dir))


def assert_same_table(actual, expected):
    """Assert equal schemas and rows, ignoring row order and comparing floats with a tolerance."""
    assert _get_schema(actual) == _get_schema(expected)
    assert actual.num_rows == expected.num_rows
    columns = actual.column_names
    projections = [columns]
    if RANK_COLUMNS & set(columns) and RANK_ORDER_COLUMNS & set(columns):
        projections = [
            [c for c in columns if c not in RANK_COLUMNS],
            [c for c in columns if c in RANK_COLUMNS | RANK_ORDER_COLUMNS],
        ]
    for projection in projections:
        for actual_row, expected_row in zip(
            _to_sorted_rows(actual, projection),
            _to_sorted_rows(expected, projection),
            strict=True,
        ):
            assert all(
                map(_is_close, actual_row, expected_row)
            ), f"{actual_row} != {expected_row}"


def _get_schema(table):
    types = [
        "timestamp" if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    return list(zip(table.column_names, types, strict=True))


def _to_sorted_rows(table, columns):
    columns_floats_last = sorted(
        columns, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return sorted(
        zip(*(table[name].to_pylist() for name in columns_floats_last), strict=True),
        key=_nulls_first_key,
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _is_close(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-20)
    return actual == wanted
