"""Test helpers for writing small input datasets and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewash.sources.catalog import SCHEMAS

NAN, INF = float("nan"), float("inf")

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
LINE_ITEM_MEASURES_DDL = (
    ", l_quantity double, l_extendedprice double, l_discount double, l_tax double"
)


def write_tables(data_dir, **tables):
    """Append rows, given as tuples, to each named table in ``data_dir`` as one Parquet file."""
    for name, rows in tables.items():
        ddl = SCHEMAS[name] + (LINE_ITEM_MEASURES_DDL if name == "lineitem" else "")
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4()}.parquet"
        )
    return str(data_dir)


def read_table(data_dir, name):
    """Read a Parquet table as a list of dicts without using Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def read_report(output_dir, job):
    return json.loads((Path(output_dir) / job / "report.json").read_text())


def collect_sorted_rows(df):
    """Collect rows as sorted tuples, replacing NaN with a sentinel string so it compares equal."""
    return normalize_rows(df.collect())


def normalize_rows(rows):
    def normalize_value(value):
        return "<NaN>" if isinstance(value, float) and math.isnan(value) else value

    def sort_key(value):
        if isinstance(value, (int, float)):
            return (1, float(f"{value:.7g}") if isinstance(value, float) else value, "")
        return (0, 0, "") if value is None else (2, 0, str(value))

    return sorted(
        (tuple(map(normalize_value, row)) for row in rows),
        key=lambda row: tuple(map(sort_key, row)),
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = normalize_rows(actual)
    expected = normalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(cell, rel=1e-9, abs=tolerance)
                    if isinstance(cell, float)
                    else cell
                )
                for cell in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir, tolerance=1e-9):
    """Assert that column names, types and rows match a DuckDB query over ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall(), tolerance)


def evaluate_column_function(spark, function, values, input_type="string"):
    """Apply a column function to each of the values."""
    table = pa.table({"value": pa.array(values, ARROW_TYPES[input_type])})
    df = spark.createDataFrame(table).coalesce(1)
    return [row[0] for row in df.select(function(df["value"])).collect()]


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples via Arrow, avoiding the Python tasks a plain list needs."""
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    arrays = {
        name: pa.array(c, ARROW_TYPES[dtype])
        for (name, dtype), c in zip(fields, columns)
    }
    return spark.createDataFrame(pa.table(arrays))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Collect ``df``, a filtered Parquet scan, and return the scan node's output row count."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def session_setting(spark, key, value):
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)
