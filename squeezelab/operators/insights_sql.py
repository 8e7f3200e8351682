"""DuckDB statements of what the report panels compute, over the raw tables as views.

Executable specifications written independently of the Spark operators; tests compare both.
"""

from squeezelab.operators.ingest_sql import (
    CLEAN_CPI_OBSERVATIONS_SQL,
    CLEAN_FX_RATES_SQL,
    CLEAN_PRICE_BARS_SQL,
    CLEAN_PRODUCTS_WITH_TAGS_SQL,
)
from squeezelab.operators.marts_sql import (
    FACT_COMMODITIES_WITH_KIND_SQL,
    FACT_FX_SQL,
    FACT_INFLATION_SQL,
    MOMENTUM_SQL,
)

# Per ticker, each fact column's own latest non-null value.
LATEST_VALUES_PER_KEY_SQL = f"""
SELECT ticker, max(date) AS date,
       arg_max(price_usd, date) FILTER (WHERE price_usd IS NOT NULL) AS price_usd,
       arg_max(wow_change_pct, date) FILTER (WHERE wow_change_pct IS NOT NULL) AS wow_change_pct,
       arg_max(yoy_change_pct, date) FILTER (WHERE yoy_change_pct IS NOT NULL) AS yoy_change_pct,
       arg_max(rolling_13w_avg, date) FILTER (WHERE rolling_13w_avg IS NOT NULL) AS rolling_13w_avg
FROM ({FACT_COMMODITIES_WITH_KIND_SQL}) GROUP BY ticker
"""

_LATEST_COMMODITY_YOY_WITH_KIND = f"""
SELECT ticker, underlying, date, price_usd, yoy_change_pct, kind
FROM ({FACT_COMMODITIES_WITH_KIND_SQL})
WHERE yoy_change_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

# Per ticker, its latest row carrying a YoY.
LATEST_COMMODITY_YOY_SQL = f"""
SELECT ticker, underlying, date, price_usd, yoy_change_pct FROM ({_LATEST_COMMODITY_YOY_WITH_KIND})
"""

# Per CPI series, its latest row carrying a YoY.
LATEST_INFLATION_YOY_SQL = f"""
SELECT idbank, category, date, cpi_index, yoy_inflation_pct
FROM ({FACT_INFLATION_SQL})
WHERE yoy_inflation_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY idbank ORDER BY date DESC) = 1
"""

# Per (idbank, commodity), each of score, commodity YoY and CPI YoY at its own latest non-null date.
LATEST_SQUEEZE_SQL = f"""
SELECT idbank, any_value(inflation_category) AS inflation_category, commodity, max(date) AS date,
       arg_max(cost_squeeze_score, date) FILTER (WHERE cost_squeeze_score IS NOT NULL) AS cost_squeeze_score,
       arg_max(commodity_yoy_pct, date) FILTER (WHERE commodity_yoy_pct IS NOT NULL) AS commodity_yoy_pct,
       arg_max(yoy_inflation_pct, date) FILTER (WHERE yoy_inflation_pct IS NOT NULL) AS yoy_inflation_pct
FROM mart_category_pressure GROUP BY idbank, commodity
"""

# Category × commodity mean score over all history, 0 for empty pairs.
SQUEEZE_MATRIX_MEAN_SQL = f"""
WITH p AS (FROM mart_category_pressure)
SELECT c.inflation_category, k.commodity, coalesce(avg(p.cost_squeeze_score), 0) AS mean_score
FROM (SELECT DISTINCT inflation_category FROM p) c
CROSS JOIN (SELECT DISTINCT commodity FROM p) k
LEFT JOIN p ON p.inflation_category = c.inflation_category AND p.commodity = k.commodity
GROUP BY 1, 2
"""

# Category × commodity mean of the latest scores, 0 for empty pairs.
SQUEEZE_MATRIX_LATEST_SQL = f"""
WITH l AS ({LATEST_SQUEEZE_SQL})
SELECT c.inflation_category, k.commodity, coalesce(avg(l.cost_squeeze_score), 0) AS latest_score
FROM (SELECT DISTINCT inflation_category FROM l) c
CROSS JOIN (SELECT DISTINCT commodity FROM l) k
LEFT JOIN l ON l.inflation_category = c.inflation_category AND l.commodity = k.commodity
GROUP BY 1, 2
"""

# Weekly YoY binned by underlying and calendar month.
YOY_HEATMAP_SQL = f"""
SELECT underlying, strftime(date, '%Y-%m') AS month, sum(yoy_change_pct) AS yoy_sum,
       avg(yoy_change_pct) AS yoy_mean, count(yoy_change_pct)::BIGINT AS yoy_count
FROM ({FACT_COMMODITIES_WITH_KIND_SQL}) WHERE yoy_change_pct IS NOT NULL GROUP BY 1, 2
"""

LIST_CATEGORIES_SQL = f"SELECT DISTINCT inflation_category FROM mart_category_pressure"

CATEGORY_DRILLDOWN_SQL = f"""
SELECT date, idbank, commodity, commodity_yoy_pct, yoy_inflation_pct, cost_squeeze_score
FROM mart_category_pressure WHERE inflation_category = 'Coffee, Tea, Cocoa'
"""

PASS_THROUGH_POINTS_SQL = f"""
SELECT date, idbank, inflation_category, commodity, commodity_yoy_pct, yoy_inflation_pct,
       CASE WHEN yoy_inflation_pct > commodity_yoy_pct THEN 'pass_through'
            WHEN yoy_inflation_pct < commodity_yoy_pct THEN 'squeeze' ELSE 'neutral' END AS regime
FROM mart_category_pressure
WHERE commodity_yoy_pct IS NOT NULL AND yoy_inflation_pct IS NOT NULL
"""

YOY_TREND_SERIES_SQL = f"""
SELECT idbank, category, date, yoy_inflation_pct FROM ({FACT_INFLATION_SQL}) WHERE yoy_inflation_pct IS NOT NULL
"""

COMMODITY_CPI_CORRELATION_SQL = f"""
SELECT idbank, commodity, count(*)::BIGINT AS n_months,
       CASE WHEN count(*) >= 3 AND stddev_pop(commodity_yoy_pct) > 0 AND stddev_pop(yoy_inflation_pct) > 0
            THEN corr(commodity_yoy_pct, yoy_inflation_pct) END AS correlation
FROM mart_category_pressure
WHERE commodity_yoy_pct IS NOT NULL AND yoy_inflation_pct IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_TOP_PRESSURE_SQL = f"""
SELECT s.country, l.idbank, l.commodity, l.cost_squeeze_score
FROM ({LATEST_SQUEEZE_SQL}) l JOIN cpi_series s ON s.idbank = l.idbank
WHERE l.cost_squeeze_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.country ORDER BY l.cost_squeeze_score DESC, l.idbank, l.commodity) = 1
"""

TOP_PRESSURE_SQL = f"""
SELECT idbank, inflation_category AS category, commodity, cost_squeeze_score AS score,
       commodity_yoy_pct, yoy_inflation_pct AS inflation_yoy_pct
FROM ({LATEST_SQUEEZE_SQL}) WHERE cost_squeeze_score IS NOT NULL
ORDER BY cost_squeeze_score DESC, idbank, commodity LIMIT 1
"""

TOP_RELIEF_SQL = f"""
SELECT idbank, inflation_category AS category, commodity, cost_squeeze_score AS score,
       commodity_yoy_pct, yoy_inflation_pct AS inflation_yoy_pct
FROM ({LATEST_SQUEEZE_SQL}) WHERE cost_squeeze_score < 0
ORDER BY cost_squeeze_score ASC, idbank, commodity LIMIT 1
"""

COMMODITY_REGIME_SQL = f"""
WITH c AS (SELECT * FROM ({_LATEST_COMMODITY_YOY_WITH_KIND}) WHERE kind = 'continuous'),
hi AS (SELECT underlying, yoy_change_pct FROM c ORDER BY yoy_change_pct DESC, underlying LIMIT 1),
lo AS (SELECT underlying, yoy_change_pct FROM c ORDER BY yoy_change_pct ASC, underlying LIMIT 1)
SELECT hi.underlying AS leader, hi.yoy_change_pct AS leader_yoy_pct,
       lo.underlying AS laggard, lo.yoy_change_pct AS laggard_yoy_pct
FROM hi CROSS JOIN lo
"""

MOMENTUM_LEADERS_SQL = f"""
WITH m AS (
    SELECT ticker,
           arg_max(change_4w_pct, date) FILTER (WHERE change_4w_pct IS NOT NULL) AS c4,
           arg_max(change_12w_pct, date) FILTER (WHERE change_12w_pct IS NOT NULL) AS c12
    FROM ({MOMENTUM_SQL}) GROUP BY ticker
),
hi AS (SELECT * FROM m ORDER BY c12 DESC NULLS LAST, ticker LIMIT 1),
lo AS (SELECT * FROM m ORDER BY c12 ASC NULLS LAST, ticker LIMIT 1)
SELECT hi.ticker AS leader, hi.c4 AS leader_change_4w_pct, hi.c12 AS leader_change_12w_pct,
       lo.ticker AS laggard, lo.c4 AS laggard_change_4w_pct, lo.c12 AS laggard_change_12w_pct
FROM hi CROSS JOIN lo
"""

FX_CONTEXT_SQL = f"""
SELECT currency, date, fx_rate AS latest,
       (fx_rate - lag(fx_rate, 3) OVER s) / NULLIF(lag(fx_rate, 3) OVER s, 0) * 100 AS change_3m_pct
FROM ({FACT_FX_SQL})
WINDOW s AS (PARTITION BY currency ORDER BY date)
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY date DESC) = 1
"""

HEADLINE_KPIS_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_COMMODITIES_WITH_KIND_SQL}) WHERE kind = 'continuous' AND price_usd IS NOT NULL)
SELECT coalesce((SELECT arg_max(fx_rate, date) FROM ({FACT_FX_SQL}) WHERE currency = 'USD' AND fx_rate IS NOT NULL), 0) AS fx_eur_usd,
       coalesce((SELECT arg_max(price_usd, date) FROM f WHERE underlying = 'Cocoa'), 0) AS cocoa_usd_t,
       coalesce((SELECT arg_max(price_usd, date) FROM f WHERE underlying = 'Coffee'), 0) AS coffee_usd_lb,
       coalesce((SELECT arg_max(price_usd, date) FROM f WHERE underlying = 'Wheat'), 0) AS wheat_usd_bu
"""

KPI_CARDS_SQL = f"""
WITH cards AS (
    SELECT 'EUR/USD' AS label, date, fx_rate AS level, yoy_change_pct AS yoy_pct
    FROM ({FACT_FX_SQL}) WHERE currency = 'USD' AND fx_rate IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY date DESC) = 1
    UNION ALL
    SELECT idbank, date, cpi_index, yoy_inflation_pct
    FROM ({FACT_INFLATION_SQL}) WHERE category = 'All Items' AND yoy_inflation_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idbank ORDER BY date DESC) = 1
    UNION ALL
    SELECT underlying, date, price_usd, yoy_change_pct
    FROM ({FACT_COMMODITIES_WITH_KIND_SQL}) WHERE kind = 'continuous' AND price_usd IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
)
SELECT label, date, level, yoy_pct,
       CASE WHEN yoy_pct > 0 THEN 'up' WHEN yoy_pct <= 0 THEN 'down' END AS direction,
       abs(yoy_pct) AS abs_change
FROM cards
"""

SOURCE_COVERAGE_SQL = f"""
SELECT (SELECT max(date) FROM ({LATEST_COMMODITY_YOY_SQL})) AS commodities_as_of,
       (SELECT max(date) FROM ({LATEST_INFLATION_YOY_SQL})) AS inflation_as_of,
       (SELECT max(date) FROM ({FACT_FX_SQL}) WHERE currency = 'USD') AS fx_as_of,
       (SELECT count(*) FROM ({FACT_FX_SQL}) WHERE currency = 'USD')::BIGINT AS fx_points
"""

EXPOSURE_COUNTS_SQL = f"""
SELECT primary_commodity_exposure AS commodity, count(product_id)::BIGINT AS product_count
FROM dim_product GROUP BY 1
"""

SAMPLE_BRANDS_SQL = f"""
WITH d AS (FROM dim_product),
firsts AS (
    SELECT primary_commodity_exposure AS commodity, brand, min(product_id) AS pos
    FROM d WHERE brand IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY pos, brand) AS rn FROM firsts
)
SELECT g.commodity, coalesce(string_agg(r.brand, ', ' ORDER BY r.rn), '') AS sample_brands
FROM (SELECT DISTINCT primary_commodity_exposure AS commodity FROM d) g
LEFT JOIN ranked r ON r.commodity = g.commodity AND r.rn <= 5
GROUP BY g.commodity
"""

RISK_TABLE_SQL = f"""
WITH counts AS ({EXPOSURE_COUNTS_SQL}),
brands AS ({SAMPLE_BRANDS_SQL}),
yoy AS (
    SELECT underlying AS commodity, yoy_change_pct
    FROM ({_LATEST_COMMODITY_YOY_WITH_KIND}) WHERE kind = 'continuous'
),
r AS (
    SELECT c.commodity, c.product_count, b.sample_brands,
           round_even(coalesce(y.yoy_change_pct, 0), 1) + 0.0 AS commodity_yoy_pct
    FROM counts c LEFT JOIN brands b USING (commodity) LEFT JOIN yoy y USING (commodity)
)
SELECT commodity, product_count, sample_brands, commodity_yoy_pct,
       CASE WHEN commodity_yoy_pct > 30 THEN 'Critical' WHEN commodity_yoy_pct > 10 THEN 'High'
            WHEN commodity_yoy_pct > 0 THEN 'Moderate' ELSE 'Low' END AS risk_level
FROM r
"""

EXPOSED_PRODUCTS_SQL = f"""
SELECT commodity, product_count, commodity_yoy_pct FROM ({RISK_TABLE_SQL}) WHERE commodity <> 'Other'
"""

TOP_PRODUCTS_SQL = f"""
SELECT code, product_name, brand, popularity_key
FROM ({CLEAN_PRODUCTS_WITH_TAGS_SQL})
WHERE list_contains(countries_tags, 'en:france')
ORDER BY popularity_key DESC, code LIMIT 250
"""

SERIES_FRESHNESS_SQL = f"""
SELECT 'price' AS source, ticker AS series, max(bar_date) AS last_date, count(*)::BIGINT AS n_rows
FROM ({CLEAN_PRICE_BARS_SQL}) GROUP BY ticker
UNION ALL
SELECT 'cpi', idbank, max(date), count(*)::BIGINT FROM ({CLEAN_CPI_OBSERVATIONS_SQL}) GROUP BY idbank
UNION ALL
SELECT 'fx', currency, max(date), count(*)::BIGINT FROM ({CLEAN_FX_RATES_SQL}) GROUP BY currency
"""


# Squeeze score with the commodity YoY in the CPI series' own currency (monthly mean reference rates).
FX_ADJUSTED_PRESSURE_SQL = f"""
WITH p AS (FROM mart_category_pressure),
r AS (SELECT currency, date, fx_rate FROM ({FACT_FX_SQL})),
l AS (
    SELECT p.*, s.currency,
           CASE WHEN s.currency = 'USD' THEN p.commodity_price_usd
                WHEN s.currency = 'EUR' THEN p.commodity_price_usd / NULLIF(p.fx_eur_usd, 0)
                ELSE p.commodity_price_usd * r.fx_rate / NULLIF(p.fx_eur_usd, 0) END AS commodity_price_local
    FROM p
    JOIN cpi_series s ON s.idbank = p.idbank
    LEFT JOIN r ON r.currency = s.currency AND r.date = p.date
),
y AS (
    SELECT l.*,
           (commodity_price_local - lag(commodity_price_local, 12) OVER w)
             / NULLIF(lag(commodity_price_local, 12) OVER w, 0) * 100 AS commodity_local_yoy_pct
    FROM l
    WINDOW w AS (PARTITION BY idbank, commodity ORDER BY date)
)
SELECT date, idbank, inflation_category, commodity, currency, commodity_price_usd, commodity_price_local,
       commodity_local_yoy_pct, yoy_inflation_pct, cost_squeeze_score,
       coalesce(commodity_local_yoy_pct, 0) - coalesce(yoy_inflation_pct, 0) AS fx_adjusted_score
FROM y
"""


# Monthly continuous price series per underlying, rebased to 100 at each series' first month.
REBASED_PRICE_INDEX_SQL = f"""
WITH m AS (
    SELECT underlying, date_trunc('month', date)::DATE AS date, arg_max(price_usd, date) AS price_usd
    FROM ({FACT_COMMODITIES_WITH_KIND_SQL})
    WHERE kind = 'continuous' AND price_usd IS NOT NULL
    GROUP BY ticker, underlying, 2
)
SELECT underlying, date, price_usd,
       price_usd / NULLIF(first_value(price_usd) OVER (PARTITION BY underlying ORDER BY date), 0) * 100 AS index_100
FROM m
"""


# Best lag (0-12 pressure rows) of commodity YoY against CPI YoY per series and commodity.
_LAGS = range(13)
PASS_THROUGH_LAG_SQL = f"""
WITH p AS (FROM mart_category_pressure),
s AS (
    SELECT idbank, commodity, yoy_inflation_pct AS y,
           {", ".join(f"lag(commodity_yoy_pct, {k}) OVER w AS x{k}" for k in _LAGS)}
    FROM p
    WINDOW w AS (PARTITION BY idbank, commodity ORDER BY date)
),
l AS (
    {" UNION ALL ".join(
        f"SELECT idbank, commodity, {k} AS lag, "
        f"count(*) FILTER (WHERE x{k} IS NOT NULL AND y IS NOT NULL) AS n, corr(y, x{k}) AS r, "
        f"stddev_pop(x{k}) FILTER (WHERE x{k} IS NOT NULL AND y IS NOT NULL) AS sx, "
        f"stddev_pop(y) FILTER (WHERE x{k} IS NOT NULL AND y IS NOT NULL) AS sy "
        f"FROM s GROUP BY idbank, commodity"
        for k in _LAGS
    )}
),
v AS (
    SELECT idbank, commodity, lag, n,
           CASE WHEN n >= 12 AND sx > 0 AND sy > 0 AND NOT isnan(r) THEN r END AS r
    FROM l
),
b AS (
    SELECT *, row_number() OVER (PARTITION BY idbank, commodity ORDER BY r DESC NULLS LAST, lag) AS rn FROM v
)
SELECT idbank, commodity,
       CASE WHEN r IS NOT NULL THEN lag END::BIGINT AS best_lag_months,
       r AS correlation,
       CASE WHEN r IS NOT NULL THEN n END AS n_months
FROM b WHERE rn = 1
"""
