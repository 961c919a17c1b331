"""Builders for small hospital test datasets. All patients and measurements are synthetic."""

from __future__ import annotations

import csv
import gzip
import random
import uuid
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardcast.sources.concepts import STANDARD_CONCEPTS
from wardcast.sources.schemas import SOURCE_TABLES, SUPPORTING_TABLES, schema_of

# Noon on the day before daylight saving time starts in the test session's time zone.
ICU_INTIME = datetime(2024, 3, 9, 12)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NAN, INF = float("nan"), float("inf")

HEART_RATE = 211
NEW_HEART_RATE = 220045
SBP = 51
SPO2 = 646
BEDSIDE_GLUCOSE = 807
UNMAPPED = 999_999
BUN, LAB_GLUCOSE, LACTATE = 51006, 50931, 50813


def write_part(data_dir: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet part file to a table's directory. Columns missing from a row are written as null."""
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema_of(table))), path / "_draft"
    )
    (path / "_draft").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_gzip_csv(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Write a table as the gzip CSV file that the loader expects."""
    names = schema_of(table).names
    float_literals = {"nan": "NaN", "inf": "Inf", "-inf": "-Inf"}
    with gzip.open(
        data_dir / f"{table.upper()}.csv.gz", "wt", newline="", encoding="utf-8"
    ) as file:
        lines = [
            [float_literals.get(repr(row.get(name)), row.get(name)) for name in names]
            for row in rows
        ]
        csv.writer(file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [map(str.upper, names), *lines]
        )


def make_csv_records(table: str, file_name: str, texts: Sequence[str]) -> list[dict]:
    """Build the ``csv_records`` rows for one source file, including its header."""
    lines = enumerate(["HEADER", *texts])
    return [
        {"table_name": table, "file_name": file_name, "record_no": i, "raw_text": text}
        for i, text in lines
    ]


class Hospital:
    """Accumulates test rows by table, pre-populated with the standard concept dictionaries."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._row_ids = count(1)
        for source, definitions in STANDARD_CONCEPTS.items():
            for concept, (itemids, lo, hi) in definitions.items():
                for itemid in itemids:
                    self.add(
                        source.concepts_table,
                        itemid=itemid,
                        concept=concept,
                        lo=lo,
                        hi=hi,
                    )

    def add(self, table: str, **columns: object) -> dict:
        row = {"row_id": next(self._row_ids), "subject_id": 0, **columns}
        self.rows[table].append(row)
        return row

    def stay(
        self,
        icustay_id: int,
        length: timedelta | None = 2 * DAY,
        intime: datetime | None = ICU_INTIME,
        **fields,
    ):
        """Add an ICU stay, and its admission and patient if missing. Their ids default to ``icustay_id``."""
        fields = {
            "hadm_id": icustay_id,
            "subject_id": icustay_id,
            "admittime": intime,
            **fields,
        }
        outtime = None if length is None else (intime or ICU_INTIME) + length
        self.add(
            "icustays", icustay_id=icustay_id, intime=intime, outtime=outtime, **fields
        )
        for table, key in (("admissions", "hadm_id"), ("patients", "subject_id")):
            if all(row[key] != fields[key] for row in self.rows[table]):
                self.add(table, **fields)

    def vital(
        self,
        icustay_id: int | None,
        value: float | None = 80,
        itemid: int | None = HEART_RATE,
        **fields,
    ) -> dict:
        columns = {"charttime": ICU_INTIME + HOUR, **fields}
        return self.add(
            "chartevents",
            icustay_id=icustay_id,
            valuenum=value,
            itemid=itemid,
            **columns,
        )

    def lab(
        self,
        hadm_id: int | None,
        value: float | None = 20,
        itemid: int | None = BUN,
        **fields,
    ) -> dict:
        columns = {"charttime": ICU_INTIME + HOUR, **fields}
        return self.add(
            "labevents", hadm_id=hadm_id, valuenum=value, itemid=itemid, **columns
        )

    def write(self, data_dir: Path) -> str:
        for table in SOURCE_TABLES | SUPPORTING_TABLES:
            write_part(data_dir, table, self.rows[table])
        return str(data_dir)


def make_edge_case_hospital(n_stays: int = 140) -> Hospital:
    """Generate stays whose measurements correlate with length of stay, mixed with edge cases the jobs must handle."""
    hospital, rng = Hospital(), random.Random(7)

    def perturb(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.1 else default

    edge_lengths = (
        None,
        -HOUR,
        0 * HOUR,
        6 * HOUR,
        DAY - SECOND,
        DAY,
        3 * DAY,
        7 * DAY,
        60 * DAY,
        60 * DAY + SECOND,
    )
    for i in range(n_stays):
        icustay_id = 2**40 + i
        hadm_id = 2**41 + i * 2 // 3
        subject_id = i * 4 // 9 - 5
        severity = rng.random()
        intime = (
            ICU_INTIME
            + 40 * (i * 2 // 3) * DAY
            + rng.randrange(30) * HOUR
            + perturb(0, 0.75) * SECOND
        )
        length = (
            edge_lengths[i // 5]
            if i < 50 and i % 5 == 0
            else round(86_400 * 12**severity) * SECOND
        )
        hospital.stay(
            icustay_id,
            None if i % 23 == 22 else length,
            None if i % 47 == 46 else intime,
            hadm_id=hadm_id,
            subject_id=subject_id,
            dbsource=perturb(rng.choice(["legacy", "current"]), None, "both", "Légacy"),
            first_careunit=perturb(
                rng.choice(["MEDICAL", "SURGICAL"]),
                None,
                "medical",
                " MEDICAL",
                "A.B `c` (d)",
            ),
            admission_type=perturb(rng.choice(["URGENT", "PLANNED"]), None, ""),
            insurance=perturb("State", None, "Mútua 'x' \\ y", "😀"),
            gender=perturb(rng.choice("MF"), None, "m", "M "),
            dob=perturb(
                ICU_INTIME - rng.randrange(7_000, 32_000) * DAY,
                None,
                ICU_INTIME - 110_000 * DAY,
                intime + 36 * HOUR,
            ),
        )

        def sample_charttime() -> datetime | None:
            edge_times = (
                None,
                intime - SECOND,
                intime,
                intime + DAY - SECOND / 2,
                intime + DAY,
                intime + 2 * DAY,
            )
            return perturb(
                intime + rng.choice([24, 24, 80]) * rng.random() * HOUR, *edge_times
            )

        for _ in range(0 if i % 19 == 18 else rng.randrange(4, 40)):
            itemid = perturb(
                rng.choice([HEART_RATE, NEW_HEART_RATE, SBP, SBP, SPO2]),
                None,
                UNMAPPED,
                BEDSIDE_GLUCOSE,
            )
            value = perturb(
                round(rng.gauss(60 + 25 * severity, 6), 1),
                None,
                NAN,
                INF,
                -1.0,
                10.0,
                300.0,
                9e9,
            )
            storetime = perturb(intime + 3 * DAY, None)
            error = perturb(rng.choice([None, 0]), 1, 2)
            join_key = perturb(icustay_id, None, -1, icustay_id)
            charttime = sample_charttime()
            hospital.vital(
                join_key,
                value,
                itemid,
                charttime=charttime,
                storetime=storetime,
                error=error,
                subject_id=subject_id,
            )
        for _ in range(0 if i % 7 == 6 else rng.randrange(14)):
            itemid = perturb(
                rng.choice([BUN, BUN, LAB_GLUCOSE]), None, UNMAPPED, LACTATE
            )
            value = perturb(
                round(rng.gauss(15 + 30 * severity, 3), 1), None, NAN, -INF, 0.0
            )
            join_key = perturb(hadm_id, None, -1)
            flag = perturb(None, "abnormal")
            hospital.lab(
                join_key,
                value,
                itemid,
                charttime=sample_charttime(),
                flag=flag,
                subject_id=subject_id,
            )
        for forecaster in ["ward", "ward", "Ward ", "constant"] + ["once"] * (i == 1):
            p_long = (
                0.5
                if forecaster == "constant"
                else round(min(max(rng.gauss(severity, 0.2), 0), 1), 1)
            )
            hospital.add(
                "stay_forecasts",
                forecast_id=len(hospital.rows["stay_forecasts"]),
                icustay_id=perturb(icustay_id, icustay_id, -1),
                forecaster=forecaster,
                predicted_days=perturb(12**p_long, None, NAN, INF, -2.0),
                predicted_class=perturb(
                    ("short", "medium", "long")[int(p_long * 2.9)],
                    None,
                    "Long",
                    "unsure",
                ),
                p_short=perturb(1 - p_long, None, NAN, 1.5, -0.0),
                p_medium=0.25,
                p_long=p_long,
            )

    for table in ("chartevents", "labevents"):
        hospital.rows[table] += rng.sample(hospital.rows[table], 40)
        rng.shuffle(hospital.rows[table])
    del hospital.rows["admissions"][2], hospital.rows["patients"][20]
    hospital.add("d_items", itemid=HEART_RATE, label="Pulse")
    hospital.add("d_items", itemid=SBP)
    hospital.add("d_labitems", itemid=BUN, label="Urea")
    return hospital
