"""Employee record schema, categorical values and star schema table definitions."""

from collections.abc import Iterable
from dataclasses import dataclass

RECORD_TYPES = {
    "employee_id": "string",
    "age": "int",
    "gender": "string",
    "education_level": "string",
    "job_role": "string",
    "industry": "string",
    "years_experience": "int",
    "ai_adoption_level": "string",
    "automation_risk": "string",
    "upskilling_required": "string",
    "job_status": "string",
    "salary_before_ai": "double",
    "salary_after_ai": "double",
    "productivity_change_pct": "double",
    "work_hours_per_week": "double",
    "job_satisfaction": "int",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
NUMBER_COLUMNS = tuple(
    name for name, dtype in RECORD_TYPES.items() if dtype != "string"
)

# The non-key record columns, and the subset of them that are strings.
DETAIL_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "employee_id")
LABEL_COLUMNS = tuple(name for name in DETAIL_COLUMNS if name not in NUMBER_COLUMNS)

COLUMN_TYPES = RECORD_TYPES | {
    "salary_change": "double",
    "salary_change_percent": "double",
    "snapshot_date": "date",
    "change_id": "bigint",
    "change_type": "string",
    "changed_at": "timestamp_ntz",
    "arrived_at": "timestamp_ntz",
    "employee_key": "bigint",
    "job_key": "bigint",
    "ai_key": "bigint",
}
SNAPSHOT_COLUMNS = ("snapshot_date", *RECORD_COLUMNS)
CHANGE_COLUMNS = (
    "change_id",
    "change_type",
    "changed_at",
    "arrived_at",
    *RECORD_COLUMNS,
)

# Maps each record column to its lowercase CSV header name.
CSV_HEADER_NAMES = {name: name for name in RECORD_COLUMNS} | {
    "productivity_change_pct": "productivity_change_%"
}

REPLACED = "Replaced"
JOB_STATUSES = ("Unchanged", "Modified", REPLACED)
LEVELS = ("Low", "Medium", "High")
PLACEHOLDER_ID = "UNKNOWN"

# The warehouse's VARCHAR lengths, in code points.
TEXT_LIMITS = {
    "employee_id": 50,
    "gender": 20,
    "education_level": 50,
    "job_role": 100,
    "industry": 100,
    "ai_adoption_level": 50,
    "automation_risk": 50,
    "upskilling_required": 10,
    "job_status": 50,
}

# Columns that are renamed in the warehouse.
WAREHOUSE_NAMES = {"productivity_change_pct": "productivity_change"}


def to_ddl(columns: Iterable[str]) -> str:
    """Return the Spark DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


@dataclass(frozen=True)
class TableSpec:
    """The name and columns of a star schema table."""

    name: str
    columns: tuple[str, ...]

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(name for name in self.columns if COLUMN_TYPES[name] == "string")

    @property
    def warehouse_columns(self) -> dict[str, str]:
        """Mapping from stored column names to warehouse column names."""
        return {name: WAREHOUSE_NAMES.get(name, name) for name in self.columns}


@dataclass(frozen=True)
class DimensionSpec(TableSpec):
    """A dimension table with one row per distinct combination of column values."""

    surrogate_key: str

    @property
    def declared_key(self) -> str:
        """The join key shared with the fact table. It is not unique within the dimension."""
        return self.columns[0]


DIM_EMPLOYEE = DimensionSpec(
    "dim_employee", ("employee_id", "age", "gender", "education_level"), "employee_key"
)
DIM_JOB = DimensionSpec(
    "dim_job", ("job_role", "industry", "years_experience"), "job_key"
)
DIM_AI = DimensionSpec(
    "dim_ai", ("ai_adoption_level", "automation_risk", "upskilling_required"), "ai_key"
)
DIMENSIONS = (DIM_EMPLOYEE, DIM_JOB, DIM_AI)
DIMENSION_COLUMNS = tuple(name for spec in DIMENSIONS for name in spec.columns)

FACT_MEASURES = (
    "job_status",
    "salary_before_ai",
    "salary_after_ai",
    "salary_change",
    "salary_change_percent",
    "productivity_change_pct",
    "work_hours_per_week",
)
FACT_TABLE = TableSpec(
    "fact_table", (*(spec.declared_key for spec in DIMENSIONS), *FACT_MEASURES)
)

# In load order: dimensions before the fact table that references them.
STAR_TABLES = (*DIMENSIONS, FACT_TABLE)
STAR_TABLE_NAMES = tuple(spec.name for spec in STAR_TABLES)

# The same tables in the joinable layout, where facts reference dimensions by surrogate key.
KEYED_STAR_TABLES = (
    *(TableSpec(spec.name, (spec.surrogate_key, *spec.columns)) for spec in DIMENSIONS),
    TableSpec(
        FACT_TABLE.name, (*(spec.surrogate_key for spec in DIMENSIONS), *FACT_MEASURES)
    ),
)

# State table for incremental updates: the job and AI dimension rows each record references.
LEDGER = TableSpec("ledger", ("employee_id", *DIM_JOB.columns, *DIM_AI.columns))
