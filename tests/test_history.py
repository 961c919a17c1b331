"""Tests that patient history statistics are exact regardless of history size."""

import pytest

from tests.support import assert_matches_sql
from wardcast.operators.history import patient_statistics
from wardcast.queries.events import PATIENT_HISTORY_SQL
from wardcast.sources.catalog import Catalog
from wardcast.sources.concepts import LABS, VITALS


@pytest.mark.parametrize(
    ("tables", "source", "max_held_rows"),
    [("tiny_dir", VITALS, 200), ("odd_dir", LABS, 0)],
)
def test_count_based_medians_are_exact_for_large_histories(
    spark, request, tables, source, max_held_rows
):
    data_dir = request.getfixturevalue(tables)
    catalog = Catalog(spark, data_dir)
    result_df = patient_statistics(
        catalog[source.events_table], source, catalog.concepts(source), max_held_rows
    )
    expected_sql = f"SELECT * EXCLUDE (source) FROM ({PATIENT_HISTORY_SQL}) WHERE source = '{source.name}'"
    assert_matches_sql(result_df, expected_sql, data_dir)
