import csv
import gzip
import json
import random

import pytest
from pyspark.sql.functions import col

from staffmart.errors import SourceError
from staffmart.functions.csv_text import parse_field, split_fields
from staffmart.quality import delivery
from staffmart.runtime import create_local_df
from staffmart.schema import RECORD_COLUMNS
from staffmart.sources import csv_files, landing
from staffmart.sources.landing import Landing, restored_file_id
from tests.support import EDGE_LINES, HEADER, assert_same_rows, collect_rows, write_csv


def reverse_fields(line: str) -> str:
    return ",".join(line.split(",")[::-1])


def test_split_fields_matches_python_csv_reader(spark):
    rng = random.Random(0)
    fields = (
        "",
        " ",
        "a",
        " b ",
        '"c,d"',
        '","',
        '""',
        '"say ""hi"""',
        "é😀",
        "#",
        "a\\",
    )
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(500)]
    split_df = create_local_df(spark, zip(lines), "line string").select(
        split_fields("line")
    )
    assert [row[0] for row in collect_rows(split_df)] == list(csv.reader(lines))


def test_numeric_parsing_is_strict(spark):
    expected_by_text = {
        "007": (7, 7.0),
        "+5": (5, 5.0),
        "2147483648": (None, 2147483648.0),
        "34.5": (None, 34.5),
        "-.5e1": (None, -5.0),
        "NaN": (None, float("nan")),
        **dict.fromkeys(
            ("", "n/a", "12%", "52,300", "1d", "0x1p3", "nan", "٣"), (None, None)
        ),
    }
    text_df = create_local_df(spark, zip(expected_by_text), "text string")
    parsed_df = text_df.select(
        "text", *(parse_field(text_df.text, dtype) for dtype in ("int", "double"))
    )
    assert_same_rows(
        parsed_df, [(text, *numbers) for text, numbers in expected_by_text.items()]
    )


def test_read_csv_infers_schema_unless_provided(spark, tmp_path):
    path = write_csv(tmp_path / "a.csv", ["007,1.5,Yes"], "id,amount,flag")
    assert collect_rows(csv_files.read_csv(spark, path)) == [(7, 1.5, "Yes")]
    typed_df = csv_files.read_csv(spark, path, "id string, amount double, flag string")
    assert collect_rows(typed_df) == [("007", 1.5, "Yes")]


def test_maps_columns_by_header_for_each_file(spark, edge_records, tmp_path):
    write_csv(tmp_path / "a.csv", EDGE_LINES[:2])
    write_csv(
        tmp_path / "late" / "Süd [2] + 50%.CSV",
        [f"x,{reverse_fields(line)}" for line in EDGE_LINES[2:4]],
        f"Site,{reverse_fields(HEADER.upper())}",
    )
    windows_text = "\N{BYTE ORDER MARK}" + "\r\n".join((HEADER, *EDGE_LINES[4:6]))
    (tmp_path / "windows.csv").write_bytes(windows_text.encode())
    compressed = gzip.compress("\n".join((HEADER, *EDGE_LINES[6:])).encode())
    (tmp_path / "packed.csv.gz").write_bytes(compressed)
    assert_same_rows(delivery.read_checked_source(spark, str(tmp_path)), edge_records)


def test_multi_split_read_skips_only_first_header_line(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    lines = [*EDGE_LINES, HEADER] * 4
    path = write_csv(tmp_path / "long.csv", lines)
    files_df = csv_files.list_files(spark, path)
    assert collect_rows(files_df.select("header_line", "data_lines")) == [
        (HEADER, len(lines))
    ]
    assert csv_files.read_records(spark, path, files_df).count() == len(lines)
    assert_same_rows(
        Landing.from_csv(spark, path).lines.select("line_text"), zip(lines)
    )


def test_validates_every_file_and_logs_rejections(spark, tmp_path, caplog):
    write_csv(tmp_path / "Süd [1] + 5%.csv")
    write_csv(tmp_path / "blank.csv", ["", "  "])
    write_csv(
        tmp_path / "narrow.csv", ["x"], HEADER.replace(",Age", "").replace("%", "pct")
    )
    (tmp_path / "empty.csv").touch()
    validation_df = delivery.check_files(csv_files.list_files(spark, str(tmp_path)))
    assert_same_rows(
        validation_df.drop("file_id"),
        [
            ("Süd [1] + 5%.csv", "ok", "", 8),
            ("blank.csv", "no_rows", "", 0),
            ("narrow.csv", "missing_columns", "age,productivity_change_pct", 1),
            ("empty.csv", "no_header", ",".join(RECORD_COLUMNS), 0),
        ],
    )
    assert caplog.text.count("refused file") == 3


def test_read_tolerates_very_wide_lines(spark, edge_records, tmp_path, caplog):
    write_csv(tmp_path / "a.csv", [EDGE_LINES[0] + ",x" * 30_000, *EDGE_LINES[1:]])
    (tmp_path / "manifest.json").write_text(
        f"{{\n{json.dumps(list(range(30_000)))}\n" * 2
    )
    (tmp_path / "list.json").write_text(json.dumps(list(range(30_000))))
    assert_same_rows(delivery.read_checked_source(spark, str(tmp_path)), edge_records)
    assert "manifest.json: missing_columns" in caplog.text


def test_header_detection_avoids_sort(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(csv_files, "pin", lambda df: df)
    csv_files.list_files(spark, write_csv(tmp_path / "a.csv")).explain()
    assert "Sort" not in capsys.readouterr().out


def test_writes_rejections_to_parquet_when_log_limit_is_exceeded(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(delivery, "_LOGGED_REFUSALS", 1)
    for name in "abc":
        write_csv(tmp_path / f"{name}.csv", [])
    delivery.report_rejected_files(
        delivery.validate_files(csv_files.list_files(spark, str(tmp_path)))
    )
    assert caplog.text.count("refused file") == 1
    assert spark.read.parquet(caplog.text.split()[-1]).count() == 3


@pytest.mark.parametrize("place", ["absent", "."])
def test_missing_or_empty_source_raises_source_error(spark, tmp_path, place):
    with pytest.raises(SourceError):
        delivery.read_checked_source(spark, str(tmp_path / place))


def test_quarantines_malformed_lines_and_parses_valid_lines(
    spark, edge_records, tmp_path
):
    # Deliberately malformed synthetic lines, mapped to their expected quarantine reasons.
    malformed_lines = {
        HEADER: "repeated_header",
        "Page 1": "too_few_fields",
        f"{EDGE_LINES[0]},": "too_many_fields",
        EDGE_LINES[0].replace("50000", '"50,000"'): "bad_number",
    }
    path = write_csv(tmp_path / "in.csv", [*EDGE_LINES, " ", *malformed_lines])
    result = delivery.quarantine_lines(
        Landing.from_csv(spark, path), str(tmp_path / "out")
    )
    assert_same_rows(
        result.quarantined.select("line_text", "reason"), malformed_lines.items()
    )
    assert_same_rows(result.accepted.select(*RECORD_COLUMNS), edge_records)


def test_restore_csv_splits_large_file_into_parts_with_headers(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_MAX_PART_LINES", 40)
    archive = Landing.from_tables(spark, awkward_dir)
    is_first_file = col("file_id") == -1
    Landing(archive.files.filter(is_first_file), archive.lines).restore_csv(
        str(tmp_path)
    )
    restored = Landing.from_csv(spark, str(tmp_path))
    assert collect_rows(restored.files.select("header_line")) == [(HEADER,)] * 3
    assert_same_rows(
        restored.lines.select(restored_file_id("file_id"), "line_text"),
        archive.lines.filter(is_first_file).select("file_id", "line_text"),
    )
