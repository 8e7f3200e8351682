"""The pressure mart and the product dimension against rows computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from squeezelab.operators import marts


def test_category_pressure_rows(spark):
    """Two series, three linked commodities: one without a price, one category without a link."""
    may, june = dt.date(2025, 5, 1), dt.date(2025, 6, 1)
    inflation = spark.createDataFrame(
        [(may, "001", "Coffee", 110.0, 4.0), (june, "001", "Coffee", 112.0, None), (june, "002", "Toys", 90.0, 1.0)],
        "date date, idbank string, category string, cpi_index double, yoy_inflation_pct double",
    )
    weeks = [
        (dt.date(2025, 5, 5), "KC=F", "Arabica", "continuous", 3.0, 10.0),
        (dt.date(2025, 5, 26), "KC=F", "Arabica", "continuous", 3.5, 25.0),
        (dt.date(2025, 6, 30), "KC=F", "Arabica", "continuous", 4.0, 30.0),
        (dt.date(2025, 5, 26), "KCN25", "Arabica", "future", 9.0, 99.0),
        (dt.date(2025, 5, 26), "SB=F", "Sugar", "continuous", None, None),
        (dt.date(2025, 6, 2), "CC=F", "Cocoa", "continuous", 8.0, None),
    ]
    facts = spark.createDataFrame(
        weeks, "date date, ticker string, underlying string, kind string, price_usd double, yoy_change_pct double"
    )
    fx = spark.createDataFrame(
        [("USD", may, 1.1, 2.0), ("GBP", june, 0.8, 1.0)], "currency string, date date, fx_rate double, yoy_change_pct double"
    )
    links = spark.createDataFrame([("Coffee", c) for c in ("Arabica", "Sugar", "Cocoa", "Cocoa")], "category string, underlying string")
    got = marts.category_pressure(inflation, facts, fx, links).collect()
    rows = {(r.date, r.idbank, r.commodity): (r.commodity_price_usd, r.commodity_yoy_pct, r.fx_eur_usd, r.cost_squeeze_score) for r in got}
    assert len(got) == 3
    assert rows == {
        (may, "001", "Arabica"): (3.5, 25.0, 1.1, 21.0),
        (june, "001", "Arabica"): (4.0, 30.0, None, 30.0),
        (june, "001", "Cocoa"): (8.0, None, None, 0.0),
    }


@pytest.mark.parametrize(
    ("category", "label"),
    [("Dark CHOCOLATE bars", "Cocoa"), ("ground coffee", "Coffee"), ("Steel bolts", "Other"), (None, "Other"), ("", "Other")],
)
def test_product_exposure(spark, category, label):
    products = spark.createDataFrame([("1", category), (None, category)], "product_id string, category string")
    rows = marts.dim_product(products).collect()
    assert [r.product_id for r in rows] == ["1"]
    assert label.lower() in rows[0].primary_commodity_exposure.lower()
