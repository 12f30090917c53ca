"""Small edge-case tables for tests. All values, including the corrupt ones, are synthetic."""

import math
import random
from datetime import date, timedelta

from staffmart.schema import (
    JOB_STATUSES,
    LEVELS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TEXT_LIMITS,
)
from tests.support import FEED_START, HEADER, make_change

_TYPICAL_VALUES = {
    "age": (18, 29, 30, 49, 50, 64),
    "gender": ("Female", "Male", "Female", "Male", "Other"),
    "education_level": ("Diploma", "Master"),
    "job_role": (
        "Store Agent",
        "Store Agent",
        "Clerk",
        "Health, Safety Lead",
        "Éditeur",
    ),
    "industry": ("Retail", "Retail", "Banking", "Mining", "教育"),
    "years_experience": (0, 2, 3, 9, 10, 17),
    "ai_adoption_level": LEVELS,
    "automation_risk": LEVELS,
    "upskilling_required": ("Yes", "No"),
    "job_status": JOB_STATUSES[:2],
    "work_hours_per_week": (40.0, 40.0, 37.5, 168.0),
    "job_satisfaction": tuple(range(1, 11)),
}
_EDGE_INTS = (None, 0, -1, 13, 14, 100, 101, 2**31 - 1, -(2**31))
_EDGE_DOUBLES = (None, None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.0, 0.01, 5e6)
_EDGE_FIELDS = (
    "n/a",
    "12%",
    '"52,300"',
    "34.5",
    "1d",
    "1f",
    "0x10",
    "nan",
    "+7",
    "007",
    ".5",
    "5.",
    "1e3",
    "-",
    ".",
    "1e",
    "2147483648",
    "9223372036854775808",
    "٣",
    "NaN",
    "1_000",
    "#5",
)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files, lines = _generate_landing_data(rng)
    return {
        "workforce_records": _records(rng, 900),
        "workforce_snapshots": _generate_snapshots(rng),
        "workforce_changes": _generate_changes(rng),
        "landed_files": files,
        "landed_lines": lines,
    }


def _pick_edge_value(rng: random.Random, column: str, typical):
    if RECORD_TYPES[column] != "string":
        return rng.choice(
            _EDGE_INTS if RECORD_TYPES[column] == "int" else _EDGE_DOUBLES
        )
    typical = typical or "None"
    limit = TEXT_LIMITS[column]
    variants = (
        typical.upper(),
        typical.lower(),
        f" {typical}",
        f"{typical}\N{NO-BREAK SPACE}",
    )
    boundary_values = ("😀" * limit, "é" * (limit + 1), typical.ljust(limit + 1))
    return rng.choice(
        (None, None, None, "", " ", "N/A", "a=b;c", "～", *variants, *boundary_values)
    )


def _generate_record(rng: random.Random, employee_id: str) -> dict:
    row = {column: rng.choice(values) for column, values in _TYPICAL_VALUES.items()}
    if rng.random() < (0.45 if row["automation_risk"] == "High" else 0.05):
        row["job_status"] = "Replaced"
    salary_before = rng.choice((40_000.0, float(rng.randrange(20_000, 90_000, 500))))
    growth_factor = rng.choice((1, 1, 1.05, 0.7, rng.uniform(0.3, 2.4)))
    row |= {
        "employee_id": employee_id,
        "salary_before_ai": salary_before,
        "salary_after_ai": round(salary_before * growth_factor, 0),
        "productivity_change_pct": round(rng.gauss(4, 6), 1),
    }
    for column in RECORD_COLUMNS:
        if rng.random() < 0.04:
            row[column] = _pick_edge_value(rng, column, row[column])
    return row


def _records(rng: random.Random, size: int) -> list[dict]:
    rows = [
        _generate_record(rng, "UNKNOWN" if i % 3 == 0 else f"E{i}") for i in range(size)
    ]
    for row in rng.sample(rows, size // 30):
        for change_pct in (None, math.nan, 0.0, -0.0):
            satisfaction = rng.choice((0, None))
            rows.append(
                row
                | {
                    "productivity_change_pct": change_pct,
                    "job_satisfaction": satisfaction,
                }
            )
    for row in rng.sample(rows, size // 60):
        for age in range(20, rng.randrange(21, 30)):
            rekeyed_row = row | {"employee_id": f"R{rng.randrange(10**6)}"}
            row = rekeyed_row | {"age": age}
            rows += [rekeyed_row, row]
    rows += rng.sample(rows, size // 10) + [rows[1]] * (size // 2) + [{}, {}]
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng: random.Random) -> list[dict]:
    employees = [
        _generate_record(rng, "UNKNOWN" if i < 20 else f"S{i}") for i in range(80)
    ]
    rows = []
    for day_offset in (0, 1, 2, 5, 6, 7, 8, 40):
        date_field = {"snapshot_date": date(2024, 2, 26) + timedelta(day_offset)}
        for i, row in enumerate(employees):
            if rng.random() < 0.3:
                column = rng.choice((*RECORD_COLUMNS[1:], *["job_status"] * 8))
                row = employees[i] = row | {column: _generate_record(rng, "")[column]}
            conflicting_row = row | {
                rng.choice(("job_status", "automation_risk", "age")): None
            }
            snapshot_rows = rng.choices(
                ([], [row], [row, row], [row, conflicting_row]), (2, 14, 1, 1)
            )[0]
            rows += [date_field | record for record in snapshot_rows]
    rng.shuffle(rows)
    return rows


def _generate_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in rng.sample(range(-50, 5_000), 500):
        employee_id = rng.choice(
            ("UNKNOWN", f"E{rng.randrange(40)}", f"N{rng.randrange(40)}")
        )
        operation = rng.choices(
            ("update", "insert", "delete", "DELETE"), (14, 2, 3, 1)
        )[0]
        payload = {} if operation == "delete" else _generate_record(rng, employee_id)
        row = (
            make_change(change_id, employee_id, rng.randrange(0, 24 * 12, 2), operation)
            | payload
        )
        delay = timedelta(
            hours=rng.choice((0, 0, -3, 6, 24, 200)), microseconds=rng.randrange(2)
        )
        rows += [row | {"arrived_at": row["changed_at"] + delay}] * rng.choice(
            (1, 1, 1, 3)
        )
    rng.shuffle(rows)
    return rows


def _generate_landing_data(rng: random.Random) -> tuple[list[dict], list[dict]]:
    header_names = dict(zip(RECORD_COLUMNS, HEADER.split(",")))
    shuffled_columns = rng.sample([*RECORD_COLUMNS, "Site", '"Notes, free"', ""], 19)
    layouts = [
        (HEADER, RECORD_COLUMNS),
        (HEADER.lower(), RECORD_COLUMNS),
        (
            ",".join(header_names.get(name, name) for name in shuffled_columns),
            shuffled_columns,
        ),
        (HEADER.removesuffix(",Job_Satisfaction"), RECORD_COLUMNS[:-1]),
        (HEADER.replace(",Age", ", Age"), RECORD_COLUMNS),
        (HEADER.replace(",", ";"), RECORD_COLUMNS),
        (None, RECORD_COLUMNS),
        ("  ", RECORD_COLUMNS),
    ]
    records = _records(rng, 120)
    contents = []
    for header, columns in layouts:
        data_lines = [
            _generate_csv_line(rng, row, columns) for row in rng.sample(records, 90)
        ]
        contents.append((header, [HEADER, *data_lines, header or ""]))
    numeric_lines = ["007,1,1,1,,Yes", f"-5,{2**31},{2**63},NaN,,No,x", "+1"]
    contents += [
        (HEADER, []),
        (HEADER, ["", "   "]),
        (None, []),
        ("small,large,huge,real,none,flag", numeric_lines),
    ]
    files = [
        {
            "file_id": file_id - 1,
            "file_name": "Export [Süd].csv",
            "landed_at": FEED_START
            + timedelta(hours=rng.randrange(12) + 12 * (file_id % 2)),
            "header_line": header,
        }
        for file_id, (header, _) in enumerate(contents)
    ]
    file_lines = [
        (file["file_id"], text)
        for file, (_, lines) in zip(files, contents)
        for text in lines
    ]
    file_lines.append((999, "a line of no listed file"))
    lines = [
        {"line_id": 7 * i - 100, "file_id": file_id, "line_text": text}
        for i, (file_id, text) in enumerate(file_lines)
    ]
    return files, rng.sample(lines, len(lines))


def _generate_csv_line(rng: random.Random, row: dict, columns) -> str:
    values = map(row.get, columns)
    fields = [
        "" if value in (None, math.inf, -math.inf) else str(value) for value in values
    ]
    fields = [f'"{field}"' if "," in field else field for field in fields]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(_EDGE_FIELDS)
    line = ",".join(fields)
    malformed_lines = (
        "",
        "  ",
        "," * (len(columns) - 1),
        ",",
        "Page 2",
        f"{line},",
        ",".join(fields[:7]),
    )
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line
