"""Test data builders and order-independent result assertions."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from staffmart.runtime import create_local_df
from staffmart.schema import (
    CHANGE_COLUMNS,
    COLUMN_TYPES,
    RECORD_COLUMNS,
    SNAPSHOT_COLUMNS,
    to_ddl,
)

HEADER = (
    "Employee_ID,Age,Gender,Education_Level,Job_Role,Industry,Years_Experience,AI_Adoption_Level,"
    "Automation_Risk,Upskilling_Required,Job_Status,Salary_Before_AI,Salary_After_AI,"
    "Productivity_Change_%,Work_Hours_Per_Week,Job_Satisfaction"
)

# Synthetic records: a duplicate, nulls, a zero salary, band boundaries, and a pair equal only after filling nulls.
EDGE_LINES = (
    "E1,29,Female,Bachelor,Analyst,Finance,2,High,Low,Yes,Modified,50000,55000,10.0,40,7",
    "E1,29,Female,Bachelor,Analyst,Finance,2,High,Low,Yes,Modified,50000,55000,10.0,40,7",
    "E2,30,Male,Master,Analyst,Retail,3,High,High,No,Replaced,40000,30000,,38,",
    "E3,49,Other,PhD,Engineer,Finance,9,Low,Low,No,Unchanged,0,1000,-5.0,45,5",
    "E4,50,Female,Master,Engineer,Retail,10,Low,Low,No,Unchanged,80000,,20.0,42,9",
    "E5,,Male,Bachelor,Analyst,,,Medium,Medium,Yes,Modified,60000,60000,1.0,40,6",
    "E6,40,Female,Bachelor,Analyst,Finance,2,High,Low,Yes,Modified,20000,25000,4.0,40,",
    "E6,40,Female,Bachelor,Analyst,Finance,2,High,Low,Yes,Modified,20000,25000,4.0,40,0",
)
_PYTHON_TYPES = {"string": str, "int": int, "double": float}
EDGE_RECORDS = tuple(
    {
        name: _PYTHON_TYPES[COLUMN_TYPES[name]](field) if field else None
        for name, field in zip(RECORD_COLUMNS, line.split(","))
    }
    for line in EDGE_LINES
)
EDGE_STAR_SIZES = {"dim_employee": 6, "dim_job": 5, "dim_ai": 4, "fact_table": 7}

FEED_START = datetime(2024, 3, 9)

TABLE_COLUMNS = {
    "workforce_records": RECORD_COLUMNS,
    "workforce_snapshots": SNAPSHOT_COLUMNS,
    "workforce_changes": CHANGE_COLUMNS,
    "landed_files": ("file_id", "file_name", "landed_at", "header_line"),
    "landed_lines": ("line_id", "file_id", "line_text"),
}

_TYPES = COLUMN_TYPES | {
    "file_id": "bigint",
    "line_id": "bigint",
    "landed_at": "timestamp_ntz",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULT_RECORD = {
    "employee_id": "E2",
    "age": 35,
    "gender": "Female",
    "education_level": "Master",
    "job_role": "Analyst",
    "industry": "Retail",
    "years_experience": 5,
    "ai_adoption_level": "High",
    "automation_risk": "Low",
    "upskilling_required": "No",
    "job_status": "Unchanged",
    "salary_before_ai": 50_000.0,
    "salary_after_ai": 55_000.0,
    "productivity_change_pct": 4.0,
    "work_hours_per_week": 40.0,
    "job_satisfaction": 7,
}


def make_record(employee_id: str | None = "E2", **overrides) -> dict:
    """Build a synthetic employee record from valid defaults and the given overrides."""
    return _DEFAULT_RECORD | {"employee_id": employee_id} | overrides


def make_change(
    change_id: int,
    employee_id: str | None,
    offset_hours: float,
    kind="update",
    **overrides,
) -> dict:
    """Build a change event at `offset_hours` after FEED_START. Arrival time defaults to event time."""
    event_time = FEED_START + timedelta(hours=offset_hours)
    metadata = {
        "change_id": change_id,
        "change_type": kind,
        "changed_at": event_time,
        "arrived_at": event_time,
    }
    payload = (
        {"employee_id": employee_id} if kind == "delete" else make_record(employee_id)
    )
    return metadata | payload | overrides


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: Sequence[str] = RECORD_COLUMNS,
) -> DataFrame:
    values = ([row.get(name) for name in columns] for row in rows)
    return create_local_df(spark, values, to_ddl(columns)).coalesce(2)


def make_changes_df(spark: SparkSession, *changes: Mapping) -> DataFrame:
    return make_df(spark, changes, CHANGE_COLUMNS)


def write_csv(
    path: Path, lines: Iterable[str] = EDGE_LINES, header: str = HEADER
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each source table to `data_dir` as Parquet. Omitted tables are written empty."""
    for table, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[_TYPES.get(name, "string")]) for name in columns
        )
        arrow_table = pa.Table.from_pylist(list(tables.get(table, ())), schema)
        pq.write_table(arrow_table, data_dir / f"{table}.parquet")
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in (name for name in TABLE_COLUMNS if name in statement):
            connection.register("loaded", pq.read_table(f"{data_dir}/{table}.parquet"))
            connection.execute(f"CREATE TABLE {table} AS FROM loaded")
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal as multisets. NaN equals NaN, and floats match within `tolerance`."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _same_value(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that `result` has the same column names, types and rows as the DuckDB query result."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def _same_value(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, since floating-point rounding may differ between results."""
    numbers = [f"{value + 0.0:.6e}" for value in row if isinstance(value, int | float)]
    return [
        "" if isinstance(value, int | float) else repr(value) for value in row
    ], numbers
