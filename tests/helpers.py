"""Helpers for building small input tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.schema import TABLE_SCHEMAS, table_schema
from touchline.sources.store import Table
from touchline.statements import build_statement

NOON = datetime(2024, 8, 1, 12, tzinfo=timezone.utc)


def _arrow_table(rows: Iterable, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def add_parquet_file(input_dir: Path, table: str, rows: Iterable) -> None:
    """Add one Parquet file to an input table."""
    table_dir = input_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        _arrow_table(rows, table_schema(table)),
        table_dir / f"part-{part_number:04d}.parquet",
    )


def write_tables(input_dir: Path, **tables: Iterable) -> str:
    """Write all input tables and return their directory; unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        add_parquet_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def read_table_rows(input_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{input_dir}/{table}.parquet").to_pylist()


def make_raw_match(
    row_id: int, team_1: str = "A", team_2: str = "B", score=(1, 0), **overrides
) -> dict:
    """Build a valid raw match row with a January date derived from ``row_id``."""
    goals_1, goals_2 = score
    return {
        "row_id": row_id,
        "match_id": f"m{row_id}",
        "season": "2020-2021",
        "match_date": f"{(row_id - 1) % 31 + 1:02d}.01.2021 15:00",
        "league": "League",
        "turn": 1,
        "team_1": team_1,
        "team_2": team_2,
        "goals_1": goals_1,
        "goals_2": goals_2,
        "winner": 1 if goals_1 > goals_2 else 2 if goals_1 < goals_2 else 0,
        **overrides,
    }


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | Iterable[dict]) -> list[dict]:
    """Collect a result as dicts, with timestamps normalized to UTC."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _sort_key(value):
    if isinstance(value, dict):
        value = [value[name] for name in sorted(value)]
    if isinstance(value, (list, tuple)):
        return True, [_sort_key(item) for item in value]
    return value is not None, round(value, 5) if isinstance(value, float) else value


def _is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding error."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])
    for rows in (actual, expected):
        rows.sort(key=lambda row: _sort_key([row[name] for name in columns]))
    for left, right in zip(actual, expected):
        mismatches = {
            name: (left[name], right[name])
            for name in columns
            if not _is_close(left[name], right[name])
        }
        assert not mismatches, f"in the row that starts {list(left.values())[:3]}"


def run_sql(input_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_sql(input_dir: str, job: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows."""
    return run_sql(input_dir, build_statement(job))


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_before(table_name: str):
    """Inject a failure just before a job writes the named table."""
    original_claim = Table.claim

    def claim_or_fail(table, **layout):
        if table.path.endswith(table_name):
            raise SimulatedFailure
        return original_claim(table, **layout)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "claim", claim_or_fail)
        yield


def list_data_files(directory: Path) -> set[tuple]:
    """Recursively list the Parquet files in a directory with their modification times."""
    return {
        (file, file.stat().st_mtime_ns) for file in Path(directory).rglob("*.parquet")
    }


def capture_executed_plans(spark, action: Callable[[], object]) -> list[str]:
    """Run ``action`` and return the final physical plan of each query it executes."""

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return [executions.apply(i) for i in range(executions.size())]

    last_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_id
    ]
