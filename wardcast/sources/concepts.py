"""Concept dictionaries that map item codes to clinical concepts and their plausible value ranges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from wardcast.functions.literals import literal_table
from wardcast.runtime import collect_bounded
from wardcast.sources.schemas import CONCEPT_COLUMNS

MAX_CODES = 20_000

ConceptDefinitions = Mapping[str, tuple[Sequence[int], float, float]]

# Vital sign concepts: (item codes from both charting systems, min plausible value, max plausible value).
STANDARD_VITALS: ConceptDefinitions = {
    "heart_rate": ((211, 220045), 10, 300),
    "sbp": ((51, 442, 455, 6701, 220179, 220050), 20, 300),
    "dbp": ((8368, 8440, 8441, 8555, 220180, 220051), 5, 200),
    "mbp": ((456, 52, 6702, 443, 220052, 220181, 225312), 10, 250),
    "resp_rate": ((615, 618, 220210, 224690), 1, 80),
    "spo2": ((646, 220277), 10, 100),
    "temp_c": ((676, 223762), 25, 45),
    "temp_f": ((678, 223761), 77, 113),
    "glucose": ((807, 811, 1529, 3745, 3744, 225664, 220621, 226537), 10, 2000),
    "gcs_total": ((198, 226755), 3, 15),
    "fio2": ((223835, 3420, 3422, 190), 0.21, 100),
    "weight_kg": ((763, 224639, 226512), 20, 400),
    "tidal_volume": ((681, 682, 683, 224685, 224684, 224686), 50, 2000),
}

# Laboratory concepts: (item codes, min plausible value, max plausible value).
STANDARD_LABS: ConceptDefinitions = {
    "creatinine": ((50912,), 0.1, 50),
    "bun": ((51006,), 1, 300),
    "sodium": ((50983, 50824), 80, 200),
    "potassium": ((50971, 50822), 1, 12),
    "chloride": ((50902, 50806), 50, 200),
    "bicarbonate": ((50882,), 2, 60),
    "anion_gap": ((50868,), 1, 50),
    "glucose": ((50931,), 5, 2000),
    "hemoglobin": ((51222,), 1, 30),
    "hematocrit": ((51221,), 5, 80),
    "wbc": ((51301, 51300), 0.1, 200),
    "platelets": ((51265,), 1, 2000),
    "lactate": ((50813,), 0.1, 50),
    "bilirubin": ((50885,), 0.1, 80),
    "inr": ((51237,), 0.1, 30),
    "ptt": ((51275,), 10, 250),
    "albumin": ((50862,), 0.5, 8),
    "calcium": ((50893,), 2, 20),
    "magnesium": ((50960,), 0.1, 10),
    "ph": ((50820,), 6.5, 8.0),
}


@dataclass(frozen=True)
class ConceptMap:
    """A validated lookup table of ``(itemid, concept, lo, hi)`` rows, small enough to broadcast."""

    table: DataFrame
    codes: tuple[int, ...]
    names: tuple[str, ...]

    @classmethod
    def from_table(cls, concepts_df: DataFrame) -> ConceptMap:
        """Build a map from a lookup table, validating that each code is unique and has a concept and a range."""
        concepts_df = concepts_df.select("itemid", "concept", "lo", "hi")
        rows = collect_bounded(concepts_df, MAX_CODES, "concept codes")
        incomplete_codes = [row.itemid for row in rows if None in tuple(row)]
        if incomplete_codes:
            raise ValueError(
                f"codes without a concept or a plausible range: {incomplete_codes}"
            )
        codes = sorted({row.itemid for row in rows})
        if len(codes) < len(rows):
            raise ValueError(
                "a code is listed more than once in the concept dictionary"
            )
        return cls(
            broadcast(concepts_df),
            tuple(codes),
            tuple(sorted({row.concept for row in rows})),
        )

    @classmethod
    def from_definitions(
        cls, spark: SparkSession, definitions: ConceptDefinitions
    ) -> ConceptMap:
        """Flatten ``{concept: (codes, lo, hi)}`` to one row per code."""
        rows = [
            (code, concept, lo, hi)
            for concept, (codes, lo, hi) in definitions.items()
            for code in codes
        ]
        return cls.from_table(literal_table(spark, rows, CONCEPT_COLUMNS))

    def has_code(self) -> Column:
        """Return a predicate matching the mapped item codes. Unlike a join, it can be pushed down to the file scan."""
        return (
            expr(f"itemid IN ({', '.join(map(str, self.codes))})")
            if self.codes
            else lit(False)
        )


@dataclass(frozen=True)
class EventSource:
    """A measurement type, with its source tables and the key that joins its events to ICU stays."""

    name: str
    events_table: str
    concepts_table: str
    items_table: str
    stay_key: str
    feature_prefix: str
    has_error_flag: bool

    @property
    def key_is_shared(self) -> bool:
        """Whether the join key can match multiple stays, such as those within one admission."""
        return self.stay_key != "icustay_id"


VITALS = EventSource(
    "vital",
    "chartevents",
    "vital_concepts",
    "d_items",
    "icustay_id",
    "",
    has_error_flag=True,
)
LABS = EventSource(
    "lab",
    "labevents",
    "lab_concepts",
    "d_labitems",
    "hadm_id",
    "lab_",
    has_error_flag=False,
)
EVENT_SOURCES = (VITALS, LABS)

STANDARD_CONCEPTS = {VITALS: STANDARD_VITALS, LABS: STANDARD_LABS}
