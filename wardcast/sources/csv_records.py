"""Validate and parse delivered CSV records that are already split into rows of raw text.

Spark's CSV parser is lenient: it accepts stray quotes, padded numbers and '7,5'. Deliveries are instead validated
against a strict grammar implemented with built-in expressions. Records are validated independently, so a
file of any size is processed in parallel across the partitions that contain its rows.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    regexp_extract_all,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from wardcast.operators.joins import union_labelled
from wardcast.runtime import (
    broadcast_if_small,
    collect_bounded,
    checkpoint,
    checkpoint_as_parquet,
    run_concurrently,
)
from wardcast.sources.schemas import MAX_BAD_RECORDS, SOURCE_TABLES, schema_of
from wardcast.sources.store import VersionedTable

LOADED = "loaded"
FAILED = "failed"
UNKNOWN = "unknown"

# A quoted (inner quotes doubled) or unquoted field. Possessive quantifiers avoid stack overflows on long values.
_FIELD = r'"(?:[^"]++|"")*+"|[^",\n]*+'

# Matches a field and its trailing comma in a well-formed record, capturing the text without enclosing quotes.
_FIELD_TEXT = r'"?+((?<=")(?:[^"]++|"")*+|[^,]*+)"?,'

# Accepted value format for each data type.
_VALUE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _field_pattern(column: StructField) -> str:
    value_pattern = _VALUE_PATTERNS.get(column.dataType.simpleString())
    return (
        f'(?:{value_pattern}|"(?:{value_pattern})?"|)'
        if value_pattern
        else f"(?:{_FIELD})"
    )


def parse_valid_rows(records_df: DataFrame, table: str) -> DataFrame:
    """Parse a table's valid records into typed rows with their ``file_name``, skipping headers (record 0).

    The regex validates quoting, field count and value formats. The casts then catch
    numeric overflow and invalid dates.
    """
    schema = schema_of(table)
    is_well_formed = col("raw_text").rlike(
        rf"\A{','.join(map(_field_pattern, schema))}\z"
    )
    fields = regexp_extract_all(concat("raw_text", lit(",")), lit(_FIELD_TEXT))
    columns_by_expr = {
        f"fields[{index}]": column for index, column in enumerate(schema)
    }
    casts_sql = ", ".join(
        f"{_cast_sql(expr, column)} AS `{column.name}`"
        for expr, column in columns_by_expr.items()
    )
    # Inlining a one-element array blocks predicate pushdown, which would duplicate the parsing in the filter.
    return (
        records_df.filter(
            (col("table_name") == table) & _is_data_record() & is_well_formed
        )
        .select("file_name", fields.alias("fields"))
        .selectExpr("*", f"inline(array(struct({casts_sql})))")
        .filter(
            " AND ".join(
                _is_parsed_sql(expr, column) for expr, column in columns_by_expr.items()
            )
        )
        .drop("fields")
    )


def _is_data_record() -> Column:
    return F.expr("record_no != 0")


def _cast_sql(expr: str, column: StructField) -> str:
    if isinstance(column.dataType, StringType):
        return f"""replace(nullif({expr}, ''), '""', '"')"""
    return f"try_cast(nullif({expr}, '') AS {column.dataType.simpleString()})"


def _is_parsed_sql(expr: str, column: StructField) -> str:
    return (
        f"(`{column.name}` IS NOT NULL OR {expr} = '')"
        if column.nullable
        else f"`{column.name}` IS NOT NULL"
    )


def build_validation_report(
    records_df: DataFrame,
    valid_dfs: Mapping[str, DataFrame],
    max_bad_records: int = MAX_BAD_RECORDS,
) -> DataFrame:
    """Return one row per file with its status and its total, bad and loaded record counts.

    ``valid_dfs`` maps known tables to their valid rows. Bad records are counted by subtraction to avoid reparsing.
    """
    keys = ["table_name", "file_name"]
    valid_df = union_labelled(
        "table_name", {table: df.select("file_name") for table, df in valid_dfs.items()}
    )
    n_valid = zeroifnull("count")
    n_bad = when(col("table_name").isin(*valid_dfs), col("n_records") - n_valid)
    return (
        records_df.groupBy(*keys)
        .agg(count_if(_is_data_record()).alias("n_records"))
        .join(valid_df.groupBy(*keys).count(), keys, "left")
        .select(
            *keys,
            "n_records",
            n_bad.alias("n_bad"),
            when(n_bad <= max_bad_records, LOADED)
            .when(n_bad > max_bad_records, FAILED)
            .otherwise(UNKNOWN)
            .alias("status"),
            when(n_bad <= max_bad_records, n_valid).otherwise(0).alias("n_loaded"),
        )
    )


class FileValidationResult(NamedTuple):
    """The per-file validation report and each table's valid rows, including those from rejected files."""

    verdicts: DataFrame
    good: Mapping[str, DataFrame]

    def accepted_rows(self, table: str) -> DataFrame:
        """Return the valid rows from a table's accepted files."""
        rejected_df = self.verdicts.filter(
            (col("table_name") == table) & (col("status") == FAILED)
        )
        return self.good[table].join(
            broadcast_if_small(rejected_df.select("file_name")),
            "file_name",
            "left_anti",
        )


def validate_files(
    records_df: DataFrame,
    tables: Collection[str],
    max_bad_records: int = MAX_BAD_RECORDS,
) -> FileValidationResult:
    """Parse the records for ``tables`` once and validate every file. Files for other tables are marked unknown."""
    parsed_dfs = run_concurrently(
        records_df.sparkSession,
        lambda name: checkpoint_as_parquet(parse_valid_rows(records_df, name), name),
        tables,
    )
    valid_dfs = dict(zip(tables, parsed_dfs))
    return FileValidationResult(
        checkpoint(build_validation_report(records_df, valid_dfs, max_bad_records)),
        valid_dfs,
    )


def ingest_delivery(
    records_df: DataFrame, target_dir: str, force: bool = False
) -> DataFrame:
    """Append accepted files to their tables and return the per-file validation report.

    Files that are already loaded are skipped. With ``force``, any table with an accepted file in the
    delivery is overwritten instead.
    """
    spark = records_df.sparkSession
    validation = validate_files(records_df, SOURCE_TABLES)
    accepted_df = (
        validation.verdicts.filter(col("status") == LOADED)
        .select("table_name")
        .distinct()
    )

    def write_table(table: str) -> None:
        target = VersionedTable(spark, f"{target_dir}/{table}")
        df = validation.accepted_rows(table)
        if force or not target.exists():
            target.replace(df)
            return
        existing_df = target.read()
        if "file_name" in existing_df.columns:
            df = df.join(
                broadcast_if_small(existing_df.select("file_name").distinct()),
                "file_name",
                "left_anti",
            )
        # Skip compaction because a streaming job may be reading the table's files.
        target.append(df, compact=False)

    run_concurrently(
        spark,
        write_table,
        [
            table
            for (table,) in collect_bounded(accepted_df, len(SOURCE_TABLES), "tables")
        ],
    )
    return validation.verdicts
