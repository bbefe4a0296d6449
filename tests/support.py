"""Test helpers for building small input tables and comparing results."""

import importlib
import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollcall.model import (
    COLUMN_TYPES,
    EVENT_COLUMNS,
    INPUT_TABLES,
    RECORD_COLUMNS,
    RESPONSE_COLUMNS,
)

START = datetime(2025, 3, 31, tzinfo=UTC)

# A synthetic profile containing every declared leaf field.
FULL_PAYLOAD = {
    "gender": "female",
    "name": {"title": "Dr", "first": "Mira", "last": "Okafor"},
    "location": {
        "street": {"number": 12, "name": "Mill Road"},
        "city": "Nelson",
        "state": "Tasman",
        "country": "New Zealand",
        "postcode": 7010,
        "coordinates": {"latitude": "-41.25", "longitude": 173.25},
        "timezone": {"offset": "+12:00", "description": "Wellington"},
    },
    "email": "mira@example.com",
    "login": {"uuid": "u-1", "username": "undeclared"},
    "dob": {"date": "1993-04-02T08:00:00.000Z", "age": 30},
    "registered": {"date": "2019-06-01T10:00:00.000Z", "age": 4},
    "phone": "555-0101",
    "cell": "555-0102",
    "id": {"name": "", "value": None},
    "picture": {"large": "l.jpg", "medium": "m.jpg", "thumbnail": "t.jpg"},
    "nat": "NZ",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START`` (a Monday at 00:00 UTC)."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def event(
    user_id: str,
    time: float | None,
    offset: int,
    processed: float = 0,
    partition: int = 0,
    **profile,
) -> dict:
    return {
        "user_id": user_id,
        "injection_timestamp": at(time),
        "processing_timestamp": at(processed),
        "record_partition": partition,
        "record_offset": offset,
        **profile,
    }


def record(
    value: dict | str | bytes | None,
    offset: int = 0,
    time: float | None = 0,
    partition: int = 0,
) -> dict:
    value = json.dumps(value) if isinstance(value, dict) else value
    return {
        "record_value": value.encode() if isinstance(value, str) else value,
        "topic": "users_created",
        "record_partition": partition,
        "record_offset": offset,
        "record_timestamp": at(time),
        "timestamp_type": -1 if time is None else 0,
    }


def response(
    body: dict | str | None,
    response_id: int = 0,
    time: float = 0,
    status: int | None = 200,
    run: int = 1,
) -> dict:
    return {
        "response_id": response_id,
        "run_id": run,
        "requested_at": at(time),
        "status_code": status,
        "response_body": json.dumps(body) if isinstance(body, dict) else body,
    }


def payload(user_id: str, **fields) -> dict:
    return {"login": {"uuid": user_id}, **fields}


def create_arrow_table(rows: Iterable[dict], columns: Sequence[str]) -> pa.Table:
    """Build an Arrow table using the library's column types. Missing fields become null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[COLUMN_TYPES.get(name, "string")]) for name in columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(
    spark: SparkSession, rows: Iterable[dict], columns: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, columns))


def create_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, EVENT_COLUMNS)


def create_records_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, RECORD_COLUMNS)


def create_responses_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, RESPONSE_COLUMNS)


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    pq.write_table(create_arrow_table(rows, INPUT_TABLES[table_name]), staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir())):05d}.parquet")


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def count_row_tuples(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(tuple(row.values()) for row in collect_dicts(result))


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding doubles to nine significant digits."""
    actual = actual.toArrow()
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(tuple(map(_comparable, row.values())) for row in collect_dicts(t))
        for t in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def assert_matches_sql(
    job: Callable, result_df: DataFrame, data_dir: str | Path
) -> None:
    """Assert that a job's result matches the query in its ``_sql`` module, on all columns or only the deterministic ones."""
    statements = vars(importlib.import_module(f"{job.__module__}_sql"))
    name = job.__name__.upper()
    if name in statements:
        assert_same_rows(result_df, run_sql(statements[name], data_dir))
    else:
        expected = run_sql(statements[f"{name}_FIXED_PART"], data_dir)
        assert_same_rows(result_df.select(expected.column_names), expected)


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    return value


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
