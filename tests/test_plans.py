"""Physical plans of the jobs: what runs where, and results that do not depend on partitioning.

No job may evaluate Python per row or pair rows without a key (cartesian or nested-loop joins);
the weekly fact must shuffle exactly twice; scans must read only the columns a job uses.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import assert_same_rows, spark_rows
from squeezelab.operators import ingest, marts, timeseries
from squeezelab.plans import checks, jobs
from squeezelab.plans.inputs import RawInputs
from squeezelab.plans.report import report_payload

PYTHON_NODES = (
    "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "MapInPandas",
    "MapInArrow", "AggregateInPandas", "WindowInPandas", "PythonUDF",
)
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = {
    "weekly_close": jobs.weekly_close,
    "monthly_last_price": jobs.monthly_last_price,
    "latest_values_per_key": jobs.latest_values_per_key,
    "latest_squeeze": jobs.latest_squeeze,
    "squeeze_matrix_mean": jobs.squeeze_matrix_mean,
    "squeeze_matrix_latest": jobs.squeeze_matrix_latest,
    "yoy_heatmap": jobs.yoy_heatmap,
    "commodity_cpi_correlation": jobs.commodity_cpi_correlation,
    "country_top_pressure": jobs.country_top_pressure,
    "top_pressure": jobs.top_pressure,
    "commodity_regime": jobs.commodity_regime,
    "momentum_leaders": jobs.momentum_leaders,
    "momentum_panel": jobs.momentum_panel,
    "price_series_arrays": jobs.price_series_arrays,
    "fx_context": jobs.fx_context,
    "headline_kpis": jobs.headline_kpis,
    "kpi_cards": jobs.kpi_cards,
    "source_coverage": jobs.source_coverage,
    "series_freshness": jobs.series_freshness,
    "risk_table": jobs.risk_table,
    "sample_brands": jobs.sample_brands,
    "top_products": jobs.top_products,
    "report_summary": checks.report_summary,
    "fx_adjusted_pressure": jobs.fx_adjusted_pressure,
    "rebased_price_index": jobs.rebased_price_index,
    "pass_through_lag": jobs.pass_through_lag,
}


def _plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_rows_and_no_keyless_pairing(spark, small_dir, name):
    plan = _plan(LAZY_JOBS[name](spark, small_dir))
    assert not [n for n in PYTHON_NODES + PAIRING_NODES if n in plan], plan


def test_report_payload_plan_has_no_python_or_pairing(spark, small_dir):
    raw = RawInputs(spark, small_dir)
    payload = report_payload(raw.facts(), raw.inflation(), raw.pressure(), raw.fx(), raw.momentum(), raw.raw("instruments"))
    plan = _plan(payload)
    assert not [n for n in PYTHON_NODES + PAIRING_NODES if n in plan]


def test_weekly_fact_shuffles_twice_and_prunes_the_bar_scan(spark, small_dir):
    plan = _plan(RawInputs(spark, small_dir).facts(), "simple")
    # one shuffle of partially aggregated weeks, one for the series window; the lookup is broadcast
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "ReadSchema: struct<ticker:string,bar_time:string,close:double,received_at:timestamp>" in plan
    assert "PushedFilters: [IsNotNull(ticker)]" in plan


def test_weekly_close_in_one_step_equals_the_daily_route(spark, odd_dir):
    raw = RawInputs(spark, odd_dir)
    bars, instruments = raw.raw("price_bars"), raw.raw("instruments")
    one_step = ingest.clean_weekly_close(bars, instruments)
    daily = timeseries.weekly_close(ingest.clean_price_bars(bars, instruments)).select(*one_step.columns)
    assert one_step.exceptAll(daily).count() == 0 and daily.exceptAll(one_step).count() == 0


def test_pressure_does_not_depend_on_partitioning(spark, odd_dir):
    raw = RawInputs(spark, odd_dir)
    expected = spark_rows(raw.pressure())
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        weekly = ingest.clean_weekly_close(raw.raw("price_bars").repartition(7), raw.raw("instruments"))
        facts = marts.fact_commodities(weekly, keep=("kind",))
        cpi = ingest.clean_cpi_observations(raw.raw("cpi_releases").repartition(5), raw.raw("cpi_series"))
        fx = marts.fact_fx(ingest.clean_fx_rates(raw.raw("fx_rates").repartition(4)))
        reshuffled = marts.category_pressure(marts.fact_inflation(cpi), facts, fx, raw.raw("category_links"))
        got = spark_rows(reshuffled)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(got, expected, rel=1e-12, abs_tol=1e-9)


def test_reject_lists_never_shuffle_the_raw_rows(spark, small_dir):
    raw = RawInputs(spark, small_dir)
    for rejects in (
        ingest.price_bar_rejects(raw.raw("price_bars"), raw.raw("instruments")),
        ingest.cpi_rejects(raw.raw("cpi_releases"), raw.raw("cpi_series")),
    ):
        plan = _plan(rejects, "simple")
        # the orphan keys were found on reduced sides and broadcast; raw rows only stream past them
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan, plan


def test_pressure_mart_joins_are_broadcasts(spark, small_dir):
    plan = _plan(RawInputs(spark, small_dir).pressure(), "simple")
    # bridge, checked commodity months and FX months all join map-side; the CPI rows stay in place
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan, plan
    assert plan.count("BroadcastHashJoin") >= 3, plan


def test_panels_of_continuous_series_drop_other_contracts_before_aggregating(spark, small_dir):
    plan = _plan(RawInputs(spark, small_dir).continuous_facts(), "simple")
    assert "LeftSemi" in plan and plan.rindex("LeftSemi") > plan.rindex("Aggregate"), plan
