"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path
from threading import Event
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.tables import FEED_LINES, WAREHOUSE_TABLES, TableSpec
from tillhouse.sources.versions import save_version
from tillhouse.sql import expected_sql

ALL_TABLES = (*WAREHOUSE_TABLES, FEED_LINES)
DEFAULT_TIMESTAMP = datetime(2020, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def _fill_row_defaults(spec: TableSpec, row_id: int, row: Mapping | tuple) -> dict:
    """Fill in the default id, batch id and timestamps. Tuple values map to the non-id columns in schema order."""
    row_dict = (
        row
        if isinstance(row, Mapping)
        else dict(zip([name for name in spec.columns if name != "id"], row))
    )
    defaults = {
        "id": row_id,
        "row_batch_id": 1,
        "row_created": DEFAULT_TIMESTAMP,
        "row_modified": DEFAULT_TIMESTAMP,
    }
    record = {"received_at": DEFAULT_TIMESTAMP, **defaults, **row_dict}
    return record | {
        name: Decimal(str(record[name]))
        for name in ("cost", "price")
        if record.get(name) is not None
    }


def write_tables(folder: Path, **rows: Iterable[Mapping | tuple]) -> str:
    """Write every table as a plain Parquet file, empty unless rows are given, and return the folder."""
    assert set(rows) <= {spec.name for spec in ALL_TABLES}
    folder.mkdir(parents=True, exist_ok=True)
    for spec in ALL_TABLES:
        schema = pa.schema(
            [(field.name, _ARROW_TYPES[field.type]) for field in spec.fields]
        )
        records = [
            _fill_row_defaults(spec, row_id, row)
            for row_id, row in enumerate(rows.get(spec.name, ()), 1)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{spec.name}.parquet"
        )
    return str(folder)


def read_tables(folder: Path | str) -> dict[str, list[dict]]:
    return {
        spec.name: pq.read_table(f"{folder}/{spec.name}.parquet").to_pylist()
        for spec in ALL_TABLES
    }


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def to_sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first. Float values are ignored when sorting."""
    normalized = [tuple(map(_to_utc, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ],
    )


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    return to_sorted_tuples((frame.select(*columns) if columns else frame).collect())


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected), (
        set(actual) - set(expected),
        set(expected) - set(actual),
    )
    for actual_row, expected_row in zip(actual, expected):
        for actual_value, expected_value in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(actual_value, float)
                and expected_value is not None
                and math.isclose(actual_value, expected_value, rel_tol=1e-9)
            )
            assert actual_value == expected_value or is_close, (
                actual_row,
                expected_row,
            )


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view per Parquet table. Queries fail rather than spill to disk."""
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "2GB"})
    for spec in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{location}/{spec.name}.parquet'"
        )
    return connection


def query(location: str, statement: str) -> list[tuple]:
    with connect_duckdb(location) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(spark: SparkSession, job: Callable, location: str) -> DataFrame:
    """Assert that a job's schema and rows match its reference SQL, and return the job's result."""
    result_df = job(spark, location)
    statement = expected_sql(job)
    columns = [
        (name, sql_type.lower())
        for name, sql_type, *_ in query(location, f"DESCRIBE {statement}")
    ]
    assert result_df.dtypes == [
        (name, _SPARK_TYPE_NAMES.get(sql_type, sql_type)) for name, sql_type in columns
    ]
    assert_same_rows(result_df.collect(), query(location, statement))
    return result_df


def submit_checks(
    request, test: Callable, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check`` for each selected ``name`` parameter of a test, concurrently as small jobs leave most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return {name: pool.submit(check, name) for name in selected_names}


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int = 10):
    """Simulate executor loss by unregistering all shuffle output every 1.5 seconds."""
    spark_env = spark._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(1.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
    future.result()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(*tables: str):
    """Make the next commit of each table, given as ``<warehouse>/<name>``, fail after its files are written."""
    pending = set(tables)

    def save_or_fail(warehouse, name, version):
        table_path = f"{warehouse.location}/{name}".removeprefix("file:")
        if table_path in pending:
            pending.remove(table_path)
            raise Stopped(table_path)
        save_version(warehouse, name, version)

    with patch("tillhouse.sources.table.save_version", save_or_fail):
        yield


def fail_after_first_commit():
    """Return a patch that makes a job fail immediately after its first commit."""

    def save_then_fail(warehouse, name, version):
        save_version(warehouse, name, version)
        raise Stopped(name)

    return patch("tillhouse.sources.table.save_version", save_then_fail)
