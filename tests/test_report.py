"""The dashboard report and the array panels, against brute-force versions and the panel jobs.

The report is checked as strict JSON (no NaN or Infinity), section by section against the panel
jobs it is built from; the array panels are rebuilt in plain Python from their long-form rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from pyspark.sql import functions as F

from helpers import spark_rows
from squeezelab.operators import insights, quality
from squeezelab.plans import checks, jobs
from squeezelab.plans.inputs import RawInputs
from squeezelab.plans.refresh import refresh_tables
from squeezelab.plans.report import REQUIRED_REPORT_KEYS, report_json, report_payload, report_summary


def _strict(text: str):
    def reject(token):
        raise ValueError(f"not strict JSON: {token}")

    return json.loads(text, parse_constant=reject)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def _half_even(x, digits):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    scale = 10.0**digits
    return float(np.rint(x * scale) / scale) + 0.0


def test_report_is_strict_json_and_matches_the_panels(spark, small_dir, tmp_path):
    texts = [r.report_json for r in checks.write_report_json(spark, small_dir, str(tmp_path / "report")).collect()]
    assert len(texts) == 1
    doc = _strict(texts[0])

    for path, keys in REQUIRED_REPORT_KEYS.items():
        node = doc
        for part in path.lstrip("$").strip(".").split(".") if path != "$" else []:
            node = node[part]
        assert set(keys) <= set(node), path

    kpis = jobs.headline_kpis(spark, small_dir).first().asDict()
    assert all(_close(doc["kpis"][k], v) for k, v in kpis.items())

    top = jobs.top_pressure(spark, small_dir).first().asDict()
    assert all(_close(doc["summary"]["top_pressure"][k], v) if isinstance(v, float) else doc["summary"]["top_pressure"][k] == v for k, v in top.items())

    coverage = jobs.source_coverage(spark, small_dir).first().asDict()
    for k, v in coverage.items():
        expected = v.isoformat() if isinstance(v, dt.date) else v
        assert doc["summary"]["coverage"][k] == expected == doc["metadata"]["sources"][k]

    matrix = doc["charts"]["squeeze_matrix"]
    cells = {(r.inflation_category, r.commodity): r.mean_score for r in jobs.squeeze_matrix_mean(spark, small_dir).collect()}
    assert matrix["x_labels"] == sorted({c for _, c in cells})
    assert matrix["y_labels"] == sorted({y for y, _ in cells})
    for y, row in zip(matrix["y_labels"], matrix["z_values"]):
        assert len(row) == len(matrix["x_labels"])
        assert all(_close(z, cells[(y, x)]) for x, z in zip(matrix["x_labels"], row))

    yoy = doc["charts"]["yoy_commodity"]
    assert yoy["values"] == sorted(yoy["values"])
    cont_yoy = {
        r.underlying: r.yoy_change_pct
        for r in insights.latest_commodity_yoy(RawInputs(spark, small_dir).facts()).where(F.col("kind") == "continuous").collect()
    }
    assert dict(zip(yoy["labels"], yoy["values"])) == cont_yoy

    for name, series in doc["charts"]["commodities"].items():
        assert series["dates"] == sorted(series["dates"]) and len(series["dates"]) == len(series["prices"]), name
    for name, panel in doc["charts"]["momentum"].items():
        assert len(panel["dates"]) == len(panel["prices"]) == len(panel["wow_pct"]), name


def test_summary_sections_are_null_on_empty_inputs(spark, small_dir):
    raw = RawInputs(spark, small_dir)
    empty_pressure = raw.pressure().where(F.lit(False))
    row = report_summary(raw.facts(), raw.inflation(), empty_pressure, raw.fx(), None, raw.raw("instruments")).collect()
    assert len(row) == 1
    s = row[0].asDict()
    assert s["top_pressure"] is None and s["top_relief"] is None and s["momentum"] is None
    assert s["commodity_regime"] is not None and s["coverage"] is not None

    payload = report_payload(raw.facts(), raw.inflation(), empty_pressure, raw.fx(), None, raw.raw("instruments"))
    doc = _strict(report_json(payload).first().report_json)
    assert doc["summary"]["top_pressure"] is None and doc["summary"]["momentum"] is None
    assert doc["charts"]["squeeze_matrix"] == {"x_labels": [], "y_labels": [], "z_values": []}
    assert doc["charts"]["momentum"] == {}


def test_momentum_panel_matches_brute_force(spark, odd_dir):
    rows = [r.asDict() for r in RawInputs(spark, odd_dir).momentum().collect()]
    expected = {}
    for ticker in {r["ticker"] for r in rows}:
        series = sorted((r for r in rows if r["ticker"] == ticker), key=lambda r: r["date"])
        last = series[-1]
        expected[ticker] = (
            [r["date"].isoformat() for r in series],
            [r["price_usd"] for r in series],
            [_half_even(r["wow_change_pct"], 2) for r in series],
            _half_even(last["change_4w_pct"], 1),
            _half_even(last["change_12w_pct"], 1),
        )
    got = {r.ticker: (r.dates, r.prices, r.wow_pct, r.change_4w, r.change_12w) for r in jobs.momentum_panel(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for ticker, (dates, prices, wow, c4, c12) in expected.items():
        g = got[ticker]
        assert g[0] == dates and g[1] == prices and g[2] == wow, ticker
        assert _close(g[3], c4) and _close(g[4], c12), ticker


def test_price_series_arrays_match_brute_force(spark, odd_dir):
    facts = [r.asDict() for r in RawInputs(spark, odd_dir).facts().where(F.col("kind") == "continuous").collect()]
    last = {}
    for r in facts:
        if r["price_usd"] is None:
            continue
        key = (r["underlying"], r["date"].replace(day=1))
        if key not in last or r["date"] > last[key][0]:
            last[key] = (r["date"], r["price_usd"])
    expected = {}
    for (underlying, month), (_, price) in sorted(last.items()):
        dates, prices = expected.setdefault(underlying, ([], []))
        dates.append(month.isoformat())
        prices.append(price)
    got = {r.underlying: (r.dates, r.prices) for r in jobs.price_series_arrays(spark, odd_dir).collect()}
    assert got == {k: (d, p) for k, (d, p) in expected.items()}


def test_check_sorted_counts_violations_inside_and_across_files(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = tmp_path / "table"
    folder.mkdir()
    pq.write_table(pa.table({"k": ["a", "a"], "d": [1, 3]}), folder / "part-a.parquet")
    # b starts below a's last row (one violation across files) and steps back once inside
    pq.write_table(pa.table({"k": ["a", "b", "a"], "d": [2, 1, 5]}), folder / "part-b.parquet")
    bad = quality.check_sorted(spark.read.parquet(str(folder)), "t", ["k", "d"]).collect()
    assert [(r.observed, r.passed) for r in bad] == [("2", False)]

    good = spark.createDataFrame([("b", 2), ("a", 1), ("a", 3), ("c", 0)], "k string, d int")
    path = str(tmp_path / "sorted")
    good.orderBy("k", "d").repartition(1).write.parquet(path)
    ok = quality.check_sorted(spark.read.parquet(path), "t", ["k", "d"]).collect()
    assert [(r.observed, r.passed) for r in ok] == [("0", True)]


def test_check_sorted_output_passes_on_a_refresh(spark, small_dir):
    rows = checks.check_sorted_output(spark, small_dir).collect()
    assert len(rows) == 6 and all(r.passed and r.observed == "0" for r in rows)


def test_report_contract_flags_missing_keys(spark, small_dir, tmp_path):
    report = checks.write_report_json(spark, small_dir, str(tmp_path / "report"))
    good = quality.check_report_keys(report, REQUIRED_REPORT_KEYS).collect()
    keys = [r for r in good if r.check == "report_key"]
    assert len(keys) == sum(len(v) for v in REQUIRED_REPORT_KEYS.values()) and all(r.passed for r in keys)

    doc = _strict(report.first().report_json)
    del doc["kpis"]
    doc["charts"]["commodities"].pop("Wheat", None)
    broken = spark.createDataFrame([(json.dumps(doc),)], "report_json string")
    failed = {(r.check, r.subject) for r in quality.check_report_keys(broken, REQUIRED_REPORT_KEYS).collect() if not r.passed}
    assert ("report_key", "kpis") in failed and ("report_commodity", "Wheat") in failed
    assert ("report_key", "kpis.fx_eur_usd") in failed
    assert ("report_key", "summary") not in failed


def test_report_file_is_one_json_line(spark, small_dir, tmp_path):
    out = tmp_path / "report"
    checks.write_report_json(spark, small_dir, str(out))
    parts = [p for p in os.listdir(out) if p.endswith(".json")]
    assert len(parts) == 1
    lines = (out / parts[0]).read_text().splitlines()
    assert len(lines) == 1 and _strict(lines[0])["metadata"]["last_updated"].endswith("Z")


def test_stored_tables_are_checked_without_a_refresh(spark, small_dir, tmp_path):
    refresh_tables(spark, small_dir, str(tmp_path))
    for check in (checks.check_table_shapes, checks.check_sorted_output):
        assert spark_rows(check(spark, small_dir, str(tmp_path))) == spark_rows(check(spark, small_dir))
