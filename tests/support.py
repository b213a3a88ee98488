"""Test helpers for writing small tables and comparing results with floating-point tolerance."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyfit.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<float>": pa.list_(pa.float32()),
}


def write_rows(path, table_name, rows):
    """Write tuples or dicts to Parquet using the table's schema. Dicts may omit null columns."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write each table as three Parquet files so that Spark reads it as multiple partitions."""
    for table_name, rows in tables.items():
        for part in range(3):
            write_rows(
                f"{data_dir}/{table_name}.parquet/{part}.parquet",
                table_name,
                rows[part::3],
            )
    return str(data_dir)


def write_files(data_dir, **texts):
    """Write UTF-8 text files without newline translation and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (data_dir / name).write_bytes(text.encode())
    return str(data_dir)


def read_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in a directory and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return pa.table(connection.sql(sql))


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float | list)]
    rounded = [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)]
    return exact, rounded


def _is_close(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    return actual == expected


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match, ignoring order. ``actual`` is a DataFrame or a list of tuples."""
    actual = actual if isinstance(actual, list) else _to_tuples(actual.toArrow())
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_rows_equal(_to_tuples(actual), _to_tuples(expected))


@contextmanager
def configured(spark, settings):
    """Override Spark session settings for the duration of a ``with`` block."""
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df, metric):
    """Execute a DataFrame and sum the given metric over all shuffle exchanges in its plan."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
