"""Tests for loading CSV files. The malformed records are synthetic."""

from pathlib import Path

import pytest

from tests.hospital import ICU_INTIME, SECOND, make_edge_case_hospital, write_gzip_csv
from tests.support import assert_same_rows, tuples
from wardcast.queries.events import vital_window_aggregates
from wardcast.sources.catalog import Catalog
from wardcast.sources.csv_files import TooManyBadRecords, load_table, load_tables
from wardcast.sources.schemas import SOURCE_TABLES, schema_of
from wardcast.sources.store import VersionedTable

VALID_PATIENT_LINE = "1,1,F,2101-01-01 00:00:00,,,,0"
MALFORMED_PATIENT_LINES = [
    "1,,F,,,,,0",
    "x,1,F,,,,,0",
    "1,1,F,2101-02-30 00:00:00,,,,0",
    "1,1,F,2101,,,,0",
    "1,1",
    f"{VALID_PATIENT_LINE},9",
]


def write_patients(output_dir: Path, lines: list[str]) -> str:
    (output_dir / "patients.csv").write_text(
        "\n".join([",".join(schema_of("patients").names), *lines])
    )
    return str(output_dir)


def test_loaded_tables_produce_same_aggregates_as_originals(spark, odd_dir, tmp_path):
    hospital = make_edge_case_hospital()
    for table in SOURCE_TABLES:
        write_gzip_csv(tmp_path, table, hospital.rows[table])
    results = load_tables(spark, str(tmp_path), f"{tmp_path}/typed")
    assert results == [
        (table, "loaded", len(hospital.rows[table])) for table in SOURCE_TABLES
    ]
    actual_df, expected_df = (
        vital_window_aggregates(spark, data_dir)
        for data_dir in (f"{tmp_path}/typed", odd_dir)
    )
    assert_same_rows(tuples(actual_df), tuples(expected_df))


@pytest.mark.parametrize("spread_bytes", [0, 10**9])
def test_strings_and_timestamps_round_trip(spark, tmp_path, spread_bytes):
    texts = [
        'a "b"',
        '"',
        "a,b",
        "two\nlines",
        "a\r\nb",
        "a\rb",
        " padded ",
        'back\\"slash\\',
        "#é😀",
        "x" * 50_000,
    ]
    ids = {"row_id": 2**62, "subject_id": -1, "hadm_id": 1}
    rows = [
        ids | {"diagnosis": text, "admittime": ICU_INTIME + 52_200.25 * SECOND}
        for text in [*texts, None, None]
    ]
    write_gzip_csv(tmp_path, "admissions", rows)
    target = VersionedTable(spark, f"{tmp_path}/typed")
    schema = schema_of("admissions")
    assert load_table(
        [f"{tmp_path}/ADMISSIONS.csv.gz"], schema, target, spread_bytes=spread_bytes
    ) == len(rows)
    assert_same_rows(
        tuples(target.read()), [tuple(map(row.get, schema.names)) for row in rows]
    )


def test_load_skips_populated_tables_and_overwrites_when_forced(spark, tmp_path):
    source = write_patients(tmp_path, [])
    target = f"{tmp_path}/typed"
    initial_results = load_tables(spark, source, target, ["PATIENTS", "notes"])
    assert initial_results == [("patients", "loaded", 0), ("notes", "unknown", None)]
    write_patients(tmp_path, [VALID_PATIENT_LINE] * 2)
    assert load_tables(spark, source, target, ["patients"]) == [
        ("patients", "loaded", 2)
    ]
    write_patients(tmp_path, [VALID_PATIENT_LINE] * 3)
    assert load_tables(spark, source, target, ["patients"]) == [
        ("patients", "skipped", 2)
    ]
    assert load_tables(spark, source, target, ["patients"], force=True) == [
        ("patients", "loaded", 3)
    ]
    assert Catalog(spark, target)["patients"].count() == 3


def test_load_with_too_many_bad_records_preserves_existing_table(spark, tmp_path):
    bad_lines = MALFORMED_PATIENT_LINES * 20
    target = f"{tmp_path}/typed"
    assert (
        load_tables(
            spark,
            write_patients(tmp_path, [VALID_PATIENT_LINE, *bad_lines[:100]]),
            target,
            ["patients"],
        )[0].n_rows
        == 1
    )
    with pytest.raises(TooManyBadRecords, match="^101 bad"):
        load_tables(
            spark,
            write_patients(
                tmp_path, [VALID_PATIENT_LINE, VALID_PATIENT_LINE, *bad_lines[:101]]
            ),
            target,
            ["patients"],
            force=True,
        )
    assert Catalog(spark, target)["patients"].count() == 1


def test_missing_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="icustays"):
        load_tables(spark, str(tmp_path), f"{tmp_path}/typed", ["icustays"])
