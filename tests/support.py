"""Helpers for building test tables and comparing results. All names and emails are fictional."""

import itertools
import json
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caselake.equivalent_sql import load_equivalent_sql
from caselake.schema import TABLES, UPLOAD_LAYOUTS
from caselake.sources.filesystem import Location
from caselake.sources.store import TableStore

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START_TIME = datetime(2025, 11, 1, tzinfo=timezone.utc)

day = date.fromisoformat


def write_tables(folder, **rows_by_table):
    """Add one file to every table in ``folder``. Rows are tuples, or dicts that may omit nulls."""
    for name in TABLES:
        add_file(folder, name, rows_by_table.get(name, []))
    return folder


def add_file(folder, name, rows):
    columns = TABLES[name].columns
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    pq.write_table(pa.Table.from_pylist(records, schema), path / "_unfinished")
    (path / "_unfinished").rename(path / f"{uuid.uuid4().hex}.parquet")


def read_table(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def client(client_id, **fields):
    return {"client_id": client_id, "first_name": "Ann", "last_name": "Lee", **fields}


def contact(contact_id, client_id, service_date, **fields):
    return {
        "client_service_id": contact_id,
        "client_id": client_id,
        "program_id": 1,
        "service_id": 1,
        "service_date": day(service_date),
        "duration_minutes": 30,
        "entered_at": START_TIME,
        **fields,
    }


def make_request(request_id, request_type, body=None, **fields):
    """Build a request from user 1, received ``request_id`` seconds after ``START_TIME``."""
    return {
        "request_id": request_id,
        "received_at": START_TIME + timedelta(seconds=request_id),
        "user_id": 1,
        "request_type": request_type,
        "body": json.dumps(body) if isinstance(body, dict) else body,
        **fields,
    }


def upload(file_id, layout, *records, header=None):
    lines = [header or ",".join(UPLOAD_LAYOUTS[layout]), *records]
    return [
        (file_id, line_number, layout, text)
        for line_number, text in enumerate(lines, 1)
    ]


def normalize_row(row):
    """Convert a row to a tuple of normalized values that can be compared across engines."""
    return tuple(map(_normalize_value, row))


def collect_in_order(df, *columns):
    """Collect a DataFrame as normalized tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [normalize_row(row.values()) for row in table.to_pylist()]


def rows(df, *columns):
    """Return the result of :func:`collect_in_order`, sorted with nulls first."""
    return sorted(collect_in_order(df, *columns), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def read_published_text(spark, target, name):
    """Return the contents of each file in a published text table."""
    files = sorted(TableStore(spark, target)[name].inputFiles())
    return [Location(spark, path).read_text() for path in files]


def connect_database(folder):
    connection = duckdb.connect()
    for name in TABLES:
        path = folder / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return connection


def assert_matches_sql(df, name, folder):
    """Assert that ``df`` matches the result of the job's equivalent SQL, and return its rows.

    Rows are compared in order if the statement ends with ORDER BY, otherwise as a multiset.
    """
    statement = load_equivalent_sql(name)
    connection = connect_database(folder)
    relation = connection.sql(statement)
    expected = [normalize_row(row) for row in relation.fetchall()]
    actual = collect_in_order(df)
    assert df.columns == relation.columns
    assert Counter(actual) == Counter(expected)
    if statement.splitlines()[-1].startswith("ORDER BY") and not statement.endswith(
        ")"
    ):
        assert actual == expected
    return actual


def run_checks_concurrently(fixture_request, check):
    """Run ``check(name)`` for each selected test using a fixture, and return the completed futures.

    Jobs on tiny tables mostly wait for Spark's scheduler, so running them concurrently saves
    minutes.
    """
    tests = fixture_request.session.items
    dependent_tests = [
        test for test in tests if fixture_request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
        return {name: pool.submit(check, name) for name in names}


@contextmanager
def session_setting(spark, name, value):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def crash_before_publishing(after=0):
    """Allow ``after`` versions to publish, then fail just before the next manifest is written.

    All data files of the failed version have been written by that point.
    """
    return _simulate_crash(manifests_written=after, at_attempt=after + 1)


def crash_after_publishing():
    """Fail immediately after the first version is published."""
    return _simulate_crash(manifests_written=1, at_attempt=1)


@contextmanager
def _simulate_crash(manifests_written, at_attempt):
    create_text = Location.create_text
    attempts = itertools.count(1)

    def failing_create_text(location, text):
        attempt = next(attempts)
        if attempt <= manifests_written:
            create_text(location, text)
        if attempt == at_attempt:
            raise OSError("simulated crash")

    with patch.object(Location, "create_text", failing_create_text):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def _normalize_value(value):
    """Round floats to 9 decimal places and convert timezone-aware datetimes to naive UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return round(value, 9) if isinstance(value, float) else value
