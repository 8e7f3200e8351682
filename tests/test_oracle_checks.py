"""Check and refresh jobs against independent DuckDB statements."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck_rows, duck_with_marts, spark_rows
from squeezelab.operators import quality_sql as qsql
from squeezelab.plans import checks

CASES = {
    "refresh_marts": (checks.refresh_marts, qsql.MART_COUNTS_SQL),
    "check_table_shapes": (checks.check_table_shapes, qsql.TABLE_SHAPES_SQL),
    "check_positive_values": (checks.check_positive_values, qsql.POSITIVE_VALUES_SQL),
    "check_required_underlyings": (checks.check_required_underlyings, qsql.REQUIRED_UNDERLYINGS_SQL),
    "check_strict_ingest": (checks.check_strict_ingest, qsql.STRICT_INGEST_SQL),
    "check_exposure_labels": (checks.check_exposure_labels, qsql.EXPOSURE_LABELS_SQL),
    "check_min_history": (checks.check_min_history, qsql.MIN_HISTORY_SQL),
    "check_latest_in_range": (checks.check_latest_in_range, qsql.LATEST_IN_RANGE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_check_matches_sql(spark, data_root, folder, name):
    raw_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, raw_dir)), duck_rows(duck_with_marts(spark, raw_dir), sql))
