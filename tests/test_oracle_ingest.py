"""Ingest jobs against independent DuckDB statements, on the small tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from helpers import assert_same_rows, duck, duck_rows, spark_rows
from squeezelab.operators import ingest_sql
from squeezelab.plans import jobs

CASES = {
    "ingest_price_bars": (jobs.ingest_price_bars, ingest_sql.CLEAN_PRICE_BARS_SQL),
    "quarantine_price_bars": (jobs.quarantine_price_bars, ingest_sql.PRICE_BAR_REJECTS_SQL),
    "ingest_fx_rates": (jobs.ingest_fx_rates, ingest_sql.CLEAN_FX_RATES_SQL),
    "quarantine_fx_observations": (jobs.quarantine_fx_observations, ingest_sql.FX_REJECTS_SQL),
    "ingest_cpi_observations": (jobs.ingest_cpi_observations, ingest_sql.CLEAN_CPI_OBSERVATIONS_SQL),
    "quarantine_cpi_observations": (jobs.quarantine_cpi_observations, ingest_sql.CPI_REJECTS_SQL),
    "ingest_products": (jobs.ingest_products, ingest_sql.CLEAN_PRODUCTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_ingest_matches_sql(spark, data_root, folder, name):
    raw_dir = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same_rows(spark_rows(job(spark, raw_dir)), duck_rows(duck(raw_dir), sql))
