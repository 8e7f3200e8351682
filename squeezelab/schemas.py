"""Declared schemas of the raw inputs and of the clean and mart tables.

Raw tables are always read with these schemas, never inferred: identifiers keep their leading
zeros, and a feed that adds columns cannot shift the ones the jobs use.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L, I = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ------------------------------------------------------------------ raw inputs

UNDERLYINGS = _struct(
    ("underlying", S), ("root", S), ("usd_unit", S), ("plausible_low", D), ("plausible_high", D)
)
CATEGORY_LINKS = _struct(("category", S), ("underlying", S))
INSTRUMENTS = _struct(
    ("ticker", S),
    ("underlying", S),
    ("kind", S),
    ("contract_month", S),
    ("venue", S),
    ("exchange_tz", S),
    ("price_divisor", I),
    ("listed_on", DT),
    ("last_trade_on", DT),
)
PRICE_BARS = _struct(
    ("ticker", S),
    ("bar_time", S),
    ("bar_interval", S),
    ("open", D),
    ("high", D),
    ("low", D),
    ("close", D),
    ("volume", L),
    ("received_at", TS),
)
FX_RATES = _struct(
    ("series_key", S),
    ("currency", S),
    ("currency_denom", S),
    ("time_period", S),
    ("obs_value", S),
    ("obs_status", S),
    ("title", S),
)
CPI_SERIES = _struct(
    ("idbank", S),
    ("category", S),
    ("country", S),
    ("currency", S),
    ("region", S),
    ("households", S),
    ("base_year", I),
    ("title", S),
)
BASKET_WEIGHTS = _struct(("country", S), ("weight_year", I), ("category", S), ("weight", D), ("published_on", DT))
CPI_OBSERVATION = _struct(("time_period", S), ("obs_value", S), ("obs_status", S))
CPI_RELEASES = _struct(("idbank", S), ("released_at", TS), ("obs", T.ArrayType(CPI_OBSERVATION)))
PRODUCT_DOCS = _struct(
    ("code", S),
    ("last_modified", TS),
    ("popularity_key", L),
    ("countries_tags", T.ArrayType(S)),
    ("doc", S),
)
# The catalogue document is parsed as a string map so that an absent key (no entry) stays
# distinguishable from a key whose value is JSON null (entry with a null value).
PRODUCT_DOC = T.MapType(S, S, True)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "underlyings": UNDERLYINGS,
    "category_links": CATEGORY_LINKS,
    "instruments": INSTRUMENTS,
    "price_bars": PRICE_BARS,
    "fx_rates": FX_RATES,
    "cpi_series": CPI_SERIES,
    "cpi_releases": CPI_RELEASES,
    "product_docs": PRODUCT_DOCS,
    "basket_weights": BASKET_WEIGHTS,
}

# ------------------------------------------------------------------ clean inputs

CLEAN_BARS = _struct(("ticker", S), ("underlying", S), ("kind", S), ("bar_date", DT), ("price_usd", D))
CLEAN_FX = _struct(("currency", S), ("date", DT), ("rate", D))
CLEAN_CPI = _struct(("idbank", S), ("category", S), ("date", DT), ("cpi_index", D))
CLEAN_PRODUCTS = _struct(
    ("code", S),
    ("product_id", S),
    ("product_name", S),
    ("brand", S),
    ("category", S),
    ("nutriscore", S),
    ("origin_country", S),
    ("popularity_key", L),
)

# ------------------------------------------------------------------ marts

DIM_DATE = _struct(("date", DT), ("year", L), ("month", L), ("quarter", L), ("month_name", S))
DIM_PRODUCT = T.StructType(CLEAN_PRODUCTS.fields + [T.StructField("primary_commodity_exposure", S, True)])
FACT_COMMODITIES = _struct(
    ("date", DT),
    ("ticker", S),
    ("underlying", S),
    ("price_usd", D),
    ("wow_change_pct", D),
    ("yoy_change_pct", D),
    ("rolling_13w_avg", D),
)
FACT_INFLATION = _struct(
    ("date", DT),
    ("idbank", S),
    ("category", S),
    ("cpi_index", D),
    ("yoy_inflation_pct", D),
    ("mom_change_pct", D),
)
FACT_FX = _struct(("currency", S), ("date", DT), ("fx_rate", D), ("yoy_change_pct", D))
MART_CATEGORY_PRESSURE = _struct(
    ("date", DT),
    ("idbank", S),
    ("inflation_category", S),
    ("cpi_index", D),
    ("yoy_inflation_pct", D),
    ("commodity", S),
    ("commodity_price_usd", D),
    ("commodity_yoy_pct", D),
    ("fx_eur_usd", D),
    ("fx_yoy_pct", D),
    ("cost_squeeze_score", D),
)
MART_MOMENTUM = _struct(
    ("date", DT),
    ("ticker", S),
    ("price_usd", D),
    ("wow_change_pct", D),
    ("rolling_13w_avg", D),
    ("change_4w_pct", D),
    ("change_12w_pct", D),
)

CHECK_RESULT = T.StructType(
    [
        T.StructField("check", S, True),
        T.StructField("subject", S, True),
        T.StructField("observed", S, True),
        T.StructField("passed", T.BooleanType(), True),
    ]
)

# Tables written by a full refresh, with their declared schemas, in write order: facts first,
# then the marts that read them.
MART_TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_product": DIM_PRODUCT,
    "fact_commodities": FACT_COMMODITIES,
    "fact_inflation": FACT_INFLATION,
    "fact_fx": FACT_FX,
    "mart_category_pressure": MART_CATEGORY_PRESSURE,
    "mart_momentum": MART_MOMENTUM,
}
CLEAN_TABLES: dict[str, T.StructType] = {
    "clean_price_bars": CLEAN_BARS,
    "clean_fx_rates": CLEAN_FX,
    "clean_cpi_observations": CLEAN_CPI,
    "clean_products": CLEAN_PRODUCTS,
}
