"""Tests for CSV ingestion against a character-by-character reference parser. The malformed records are synthetic."""

import random
import re
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.hospital import make_csv_records, write_part
from tests.support import assert_same_rows, tuples
from wardcast.queries import ingest, live
from wardcast.sources.catalog import Catalog
from wardcast.sources.csv_records import parse_valid_rows, ingest_delivery
from wardcast.sources.schemas import SOURCE_TABLES, schema_of


def split_fields(text):
    fields, state = [""], "start"
    for character in text:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and character == '"':
            state = "quoted"
        elif state == "closed" or character in '"\n':
            raise ValueError("broken quoting")
        else:
            fields[-1], state = fields[-1] + character, "bare"
    if state == "quoted":
        raise ValueError("broken quoting")
    return fields


def parse_value(text, field):
    dtype = field.dataType.simpleString()
    if not text and field.nullable:
        return None
    if dtype == "string":
        return text
    if (
        dtype == "bigint"
        and set(text) <= set("+-0123456789")
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if dtype == "double" and set(text) <= set("+-.eE0123456789"):
        return float(text)
    if dtype == "timestamp_ntz" and re.sub("[0-9]", "#", text) == "####-##-## ##:##:##":
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError("unreadable value")


def parse_record(text, schema):
    """Parse a CSV record into a tuple of typed values, or return None if it is malformed."""
    try:
        return tuple(
            parse_value(*pair) for pair in zip(split_fields(text), schema, strict=True)
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def sample_files(spark, small_dir):
    """Parse the sample files with the reference parser and return their records keyed by (table, file name)."""
    schemas = {table: schema_of(table) for table in SOURCE_TABLES}
    records_by_file = defaultdict(list)
    for row in pq.read_table(f"{small_dir}/csv_records.parquet").to_pylist():
        records = records_by_file[row["table_name"], row["file_name"]]
        if row["record_no"]:
            records.append(
                parse_record(row["raw_text"], schemas.get(row["table_name"], ()))
            )
    return records_by_file


def test_validation_reports_expected_status_per_file(spark, small_dir, sample_files):
    expected = []
    for (table, name), records in sample_files.items():
        n_bad = records.count(None)
        load_result = (
            (n_bad, "loaded", len(records) - n_bad)
            if n_bad <= 100
            else (n_bad, "failed", 0)
        )
        expected.append(
            (
                table,
                name,
                len(records),
                *(load_result if table in SOURCE_TABLES else (None, "unknown", 0)),
            )
        )
    assert {row[4] for row in expected} == {"loaded", "failed", "unknown"}
    assert_same_rows(tuples(ingest.ingest_validate(spark, small_dir)), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (ingest.ingest_chart_files, "chartevents"),
        (ingest.ingest_admission_files, "admissions"),
    ],
)
def test_typed_tables_contain_valid_rows_from_accepted_files(
    spark, small_dir, sample_files, query, table
):
    accepted_files = {
        name: rows
        for (file_table, name), rows in sample_files.items()
        if file_table == table and rows.count(None) <= 100
    }
    result_df = query(spark, small_dir)
    assert result_df.dtypes[1:] == Catalog(spark, small_dir)[table].dtypes
    assert_same_rows(
        tuples(result_df),
        [(name, *row) for name, rows in accepted_files.items() for row in rows if row],
        0,
    )


def test_streaming_ingest_report_matches_reference_parser(
    spark, small_dir, sample_files
):
    expected = []
    for (table, name), records in sample_files.items():
        if table == "chartevents":
            n_bad = records.count(None)
            rows = [row for row in records if row and n_bad <= 100]
            timestamps = sorted(row[5] for row in rows if row[5]) or [None]
            expected.append(
                (
                    name,
                    "loaded" if n_bad <= 100 else "failed",
                    n_bad,
                    len(rows),
                    timestamps[0],
                    timestamps[-1],
                )
            )
    assert_same_rows(tuples(live.stream_chart_ingest(spark, small_dir)), expected)


def test_edge_case_records_match_reference_parser(spark, tmp_path):
    edge_cases = [
        "",
        '""',
        '"',
        '""""',
        '"a"b',
        'a"b',
        '"a""b,\n\\"',
        "a\nb",
        "a\rb",
        " 7",
        "7 ",
        '"7"',
        "+7",
        "-0",
        "7.",
    ]
    edge_cases += [
        ".5",
        "1e5",
        "1E-5",
        "e5",
        "7,5",
        '"7,5"',
        "٧",
        "NaN",
        "inf",
        "0x7",
        "7d",
        "7L",
        "\\",
        "\0",
        "\uffff",
        "é😀",
    ]
    edge_cases += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        str(-(2**63) - 1),
        "0" * 30 + "7",
        '"' + 'x""' * 30_000 + '"',
    ]
    dates = (
        "2204-02-29",
        "2200-02-29",
        "2201-04-31",
        "2201-1-1",
        "0000-01-01",
        "1582-10-10",
    )
    edge_cases += [f"{date} 00:00:00" for date in dates]
    edge_cases += [
        f"2024-03-10{time}"
        for time in (
            "",
            " 02:30:00",
            " 24:00:00",
            " 23:59:60",
            "T02:30:00",
            " 02:30:00.5",
        )
    ]
    valid_fields = [
        "1",
        "2",
        "3",
        "4",
        "2201-01-01 10:00:00",
        "text",
        "1.5",
        "unit",
        "flag",
    ]
    rng = random.Random(5)
    raw_records = [
        ",".join([*valid_fields[:i], field, *valid_fields[i + 1 :]])
        for i in (0, 2, 4, 5, 6, 8)
        for field in edge_cases
    ]
    raw_records += [
        ",".join(
            [*valid_fields[:7], "".join(rng.choices('"",a\n', k=rng.randrange(9)))]
        )
        for _ in range(3_000)
    ]
    write_part(
        tmp_path,
        "csv_records",
        make_csv_records(
            "labevents", "odd", ["", ",".join(valid_fields[1:]), *raw_records]
        ),
    )
    schema = schema_of("labevents")
    expected = [
        row for row in (parse_record(text, schema) for text in raw_records) if row
    ]
    valid_df = parse_valid_rows(
        Catalog(spark, tmp_path)["csv_records"], "labevents"
    ).drop("file_name")
    assert_same_rows(tuples(valid_df), expected, 0)


def test_files_over_bad_record_limit_are_rejected_without_writing_rows(spark, tmp_path):
    records = [
        *make_csv_records(
            "d_labitems", "at the limit", ["1,1,,,,", "1,1,,,,", *["broken"] * 100]
        ),
        *make_csv_records("d_labitems", "over it", ["2,2,,,,", *["broken"] * 101]),
        *make_csv_records("d_labitems", "header only", []),
        *make_csv_records("patients", "over it", ["3,3,,,,,,", *["broken"] * 101]),
        *make_csv_records("PATIENTS", "wrong case", ["4,4,,,,,,"]),
    ]
    write_part(tmp_path, "csv_records", records)
    report_df = ingest_delivery(
        Catalog(spark, tmp_path)["csv_records"], f"{tmp_path}/typed"
    )
    assert sorted(tuples(report_df)) == [
        ("PATIENTS", "wrong case", 1, None, "unknown", 0),
        ("d_labitems", "at the limit", 102, 100, "loaded", 2),
        ("d_labitems", "header only", 0, 0, "loaded", 0),
        ("d_labitems", "over it", 102, 101, "failed", 0),
        ("patients", "over it", 102, 101, "failed", 0),
    ]
    catalog = Catalog(spark, tmp_path / "typed")
    assert tuples(catalog["d_labitems"].select("itemid")) == [(1,), (1,)]
    assert not catalog.paths("patients")
