"""Helpers for building small extracts and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymart.plain_sql import build_query_sql, prepend_shared_ctes
from tallymart.schema import extracts
from tallymart.schema.extracts import Extract
from tallymart.sources.files import Journal

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_rows(path: Path, extract: Extract, rows: Iterable[Sequence]) -> None:
    """Write an extract's rows as Parquet, padding missing trailing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in extract.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streams ignore dotfiles, so write to one and rename it to avoid exposing a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema),
        temp_path,
    )
    temp_path.replace(path)


def write_extracts(data_dir: Path, rows: Mapping[Extract, Iterable[Sequence]]) -> str:
    """Write each extract as a single-file Parquet directory; extracts not in `rows` are empty."""
    for extract in extracts.ALL:
        write_rows(
            data_dir / f"{extract.name}.parquet/0.parquet",
            extract,
            rows.get(extract, []),
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for extract in extracts.ALL:
        path = Path(data_dir) / f"{extract.name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {extract.name} AS FROM read_parquet('{source}')"
        )
    return connection


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the shared CTEs that define the cleaned tables and facts."""
    return connect_duckdb(data_dir).execute(prepend_shared_ctes(query)).fetchall()


def assert_matches_sql(
    actual_df: DataFrame, data_dir: str, package: str, query_name: str
) -> None:
    expected = connect_duckdb(data_dir).execute(build_query_sql(package, query_name))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""

    def sort_key(row: Sequence) -> list:
        return [
            (False, 0) if v is None or isinstance(v, float) else (True, v) for v in row
        ]

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_parquet_rows(paths: Iterable[Path], table: str) -> int:
    table_paths = (path for path in paths if f"/{table}/load=" in str(path))
    return sum(pq.read_metadata(path).num_rows for path in table_paths)


@contextmanager
def power_cut(before_publishing: str):
    """Inject a failure just before the given table's next commit and expect the block to raise."""
    original_add = Journal.add

    def add_or_fail(journal, version, record):
        if f"/{before_publishing}/" in journal.folder.path:
            raise OSError("power cut")
        original_add(journal, version, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Journal, "add", add_or_fail)
        yield


def list_sql_queries(package: str) -> list[str]:
    """Return the sorted names of the package's queries that have a SQL file."""
    return sorted(
        path.name.removesuffix(".sql") for path in (files(package) / "sql").iterdir()
    )
