"""Schema definitions for the input tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# The hospital's seven source tables. Column order matches the CSV files.
SOURCE_TABLES = {
    "patients": """
        row_id bigint not null, subject_id bigint not null, gender string, dob timestamp_ntz, dod timestamp_ntz,
        dod_hosp timestamp_ntz, dod_ssn timestamp_ntz, expire_flag bigint""",
    "admissions": """
        row_id bigint not null, subject_id bigint not null, hadm_id bigint not null, admittime timestamp_ntz,
        dischtime timestamp_ntz, deathtime timestamp_ntz, admission_type string, admission_location string,
        discharge_location string, insurance string, language string, religion string, marital_status string,
        ethnicity string, edregtime timestamp_ntz, edouttime timestamp_ntz, diagnosis string,
        hospital_expire_flag bigint, has_chartevents_data bigint""",
    "icustays": """
        row_id bigint not null, subject_id bigint not null, hadm_id bigint not null, icustay_id bigint not null,
        dbsource string, first_careunit string, last_careunit string, first_wardid bigint, last_wardid bigint,
        intime timestamp_ntz, outtime timestamp_ntz, los double""",
    "d_items": """
        row_id bigint not null, itemid bigint not null, label string, abbreviation string, dbsource string,
        linksto string, category string, unitname string, param_type string, conceptid bigint""",
    "chartevents": """
        row_id bigint not null, subject_id bigint not null, hadm_id bigint, icustay_id bigint, itemid bigint,
        charttime timestamp_ntz, storetime timestamp_ntz, cgid bigint, value string, valuenum double,
        valueuom string, warning bigint, error bigint, resultstatus string, stopped string""",
    "d_labitems": """
        row_id bigint not null, itemid bigint not null, label string, fluid string, category string,
        loinc_code string""",
    "labevents": """
        row_id bigint not null, subject_id bigint not null, hadm_id bigint, itemid bigint, charttime timestamp_ntz,
        value string, valuenum double, valueuom string, flag string""",
}

CONCEPT_COLUMNS = "itemid bigint, concept string, lo double, hi double"

# Configuration, raw deliveries and external forecasts, stored alongside the source tables.
SUPPORTING_TABLES = {
    "vital_concepts": CONCEPT_COLUMNS,
    "lab_concepts": CONCEPT_COLUMNS,
    "csv_records": "record_id bigint, table_name string, file_name string, record_no bigint, raw_text string",
    "stay_forecasts": """
        forecast_id bigint, icustay_id bigint, forecaster string, issued_at timestamp_ntz, predicted_days double,
        predicted_class string, p_short double, p_medium double, p_long double""",
}

# A file or load with more bad records than this is rejected entirely.
MAX_BAD_RECORDS = 100


@cache
def schema_of(table: str) -> StructType:
    """Return a table's declared schema. Required columns are non-nullable."""
    return StructType.fromDDL((SOURCE_TABLES | SUPPORTING_TABLES)[table])
