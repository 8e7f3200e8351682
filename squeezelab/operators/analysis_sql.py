"""DuckDB statements of what the jobs on shocks, forecasts, gaps and baskets compute.

Those that start from `mart_category_pressure` or `dim_product` need these as views; the others read the raw tables.
"""

from squeezelab.operators.ingest_sql import CLEAN_CPI_OBSERVATIONS_SQL, CLEAN_PRICE_BARS_SQL
from squeezelab.operators.marts_sql import FACT_COMMODITIES_WITH_KIND_SQL, FACT_FX_SQL, WEEKLY_CLOSE_SQL

# Daily index per underlying: each day's front contract against its own last price, multiplied up from 100.
ROLL_ADJUSTED_INDEX_SQL = f"""
WITH bars AS ({CLEAN_PRICE_BARS_SQL}), priced AS (
    SELECT b.*, i.contract_month, lag(b.price_usd) OVER (PARTITION BY b.ticker ORDER BY bar_date) AS before
    FROM bars b JOIN instruments i USING (ticker)
    WHERE b.kind = 'future' AND b.price_usd > 0 AND i.contract_month IS NOT NULL
), front AS (
    SELECT * FROM priced
    QUALIFY row_number() OVER (PARTITION BY underlying, bar_date ORDER BY contract_month, ticker) = 1
), factors AS (
    SELECT *, CASE WHEN bar_date = min(bar_date) OVER (PARTITION BY underlying) THEN 1
                   ELSE coalesce(price_usd / before, 1) END AS factor
    FROM front
)
SELECT underlying, bar_date, ticker, price_usd,
       100 * exp(sum(ln(factor)) OVER (PARTITION BY underlying ORDER BY bar_date)) AS price_index
FROM factors
"""

# A month starts an episode if the month before it is no month of shock; each month belongs to the last start before it.
SHOCK_EPISODES_SQL = """
WITH hot AS (
    SELECT * FROM mart_category_pressure
    WHERE commodity_yoy_pct > 10 AND yoy_inflation_pct IS NOT NULL
), starts AS (
    SELECT h.idbank, h.commodity, h.date FROM hot h
    WHERE NOT EXISTS (FROM hot p WHERE p.idbank = h.idbank AND p.commodity = h.commodity AND p.date = h.date - INTERVAL 1 MONTH)
), member AS (
    SELECT h.*, (SELECT max(s.date) FROM starts s WHERE s.idbank = h.idbank AND s.commodity = h.commodity AND s.date <= h.date) AS start_date
    FROM hot h
)
SELECT idbank, commodity, start_date, max(date) AS end_date, count(*) AS n_months, max(commodity_yoy_pct) AS peak_yoy_pct,
       avg(commodity_yoy_pct) AS commodity_mean_pct, avg(yoy_inflation_pct) AS cpi_mean_pct,
       (avg(commodity_yoy_pct) - avg(yoy_inflation_pct)) / avg(commodity_yoy_pct) * 100 AS absorbed_pct
FROM member GROUP BY idbank, commodity, start_date
"""

CATEGORY_VULNERABILITY_SQL = """
WITH squeezes AS (
    SELECT inflation_category, greatest(commodity_yoy_pct - yoy_inflation_pct, 0) AS squeeze
    FROM mart_category_pressure WHERE commodity_yoy_pct IS NOT NULL AND yoy_inflation_pct IS NOT NULL
)
SELECT inflation_category, count(*) AS n_points, 100.0 * count(*) FILTER (squeeze > 0) / count(*) AS squeezed_pct,
       avg(squeeze) AS mean_squeeze_pct,
       row_number() OVER (ORDER BY avg(squeeze) DESC, inflation_category) AS vulnerability_rank
FROM squeezes GROUP BY inflation_category
"""

# Pairs of a month's commodity change and the CPI change six calendar months later.
_PAIRS = """
pairs AS (
    SELECT a.idbank, a.commodity, a.commodity_yoy_pct AS x, b.yoy_inflation_pct AS y, b.date AS later
    FROM mart_category_pressure a
    JOIN mart_category_pressure b ON b.idbank = a.idbank AND b.commodity = a.commodity AND b.date = a.date + INTERVAL 6 MONTH
    WHERE a.commodity_yoy_pct IS NOT NULL AND b.yoy_inflation_pct IS NOT NULL
)"""

PASS_THROUGH_FORECAST_SQL = f"""
WITH {_PAIRS}, lines AS (
    SELECT idbank, commodity, count(*) AS n_pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs GROUP BY ALL HAVING count(*) >= 12 AND min(x) <> max(x)
), latest AS (
    SELECT idbank, commodity, max(date) AS base_date, arg_max(commodity_yoy_pct, date) AS x
    FROM mart_category_pressure WHERE commodity_yoy_pct IS NOT NULL GROUP BY ALL
)
SELECT l.*, base_date, (base_date + INTERVAL 6 MONTH)::DATE AS forecast_date, intercept + slope * x AS forecast_yoy_pct
FROM lines l JOIN latest USING (idbank, commodity)
"""

# Every past month gets a line of its own from the pairs complete by then.
FORECAST_BACKTEST_SQL = f"""
WITH {_PAIRS}, forecasts AS (
    SELECT b.idbank, b.commodity, b.date, b.yoy_inflation_pct AS now,
           regr_intercept(p.y, p.x) + regr_slope(p.y, p.x) * b.commodity_yoy_pct AS forecast
    FROM mart_category_pressure b
    JOIN pairs p ON p.idbank = b.idbank AND p.commodity = b.commodity AND p.later <= b.date
    WHERE b.commodity_yoy_pct IS NOT NULL AND b.yoy_inflation_pct IS NOT NULL
    GROUP BY b.idbank, b.commodity, b.date, b.yoy_inflation_pct, b.commodity_yoy_pct
    HAVING count(*) >= 12 AND min(p.x) <> max(p.x)
)
SELECT f.idbank, f.commodity, count(*) AS n_forecasts, avg(abs(f.forecast - a.yoy_inflation_pct)) AS forecast_error,
       avg(abs(f.now - a.yoy_inflation_pct)) AS unchanged_error
FROM forecasts f
JOIN mart_category_pressure a ON a.idbank = f.idbank AND a.commodity = f.commodity AND a.date = f.date + INTERVAL 6 MONTH
WHERE a.yoy_inflation_pct IS NOT NULL
GROUP BY f.idbank, f.commodity
"""

BASKET_COST_PRESSURE_SQL = f"""
WITH facts AS ({FACT_COMMODITIES_WITH_KIND_SQL}), months AS (
    SELECT underlying, date_trunc('month', date)::DATE AS date, arg_max_null(yoy_change_pct, date) AS yoy
    FROM facts WHERE kind = 'continuous' GROUP BY ALL
), costs AS (
    SELECT category, date, avg(yoy) AS cost
    FROM (SELECT DISTINCT * FROM category_links) JOIN months USING (underlying) WHERE yoy IS NOT NULL GROUP BY ALL
), weights AS (
    SELECT country, category, weight_year, weight FROM basket_weights WHERE weight > 0 AND NOT isnan(weight)
    QUALIFY row_number() OVER (PARTITION BY country, category, weight_year ORDER BY published_on DESC, weight DESC) = 1
), held AS (
    SELECT w.country, c.*, w.weight FROM costs c JOIN weights w USING (category) WHERE w.weight_year <= year(c.date)
    QUALIFY row_number() OVER (PARTITION BY w.country, c.category, c.date ORDER BY w.weight_year DESC) = 1
)
SELECT country, category, date, cost AS input_cost_yoy_pct,
       weight / sum(weight) OVER (PARTITION BY country, date) * 100 AS weight_pct,
       weight / sum(weight) OVER (PARTITION BY country, date) * cost AS contribution_pct
FROM held
"""

BRAND_COST_EXPOSURE_SQL = f"""
WITH facts AS ({FACT_COMMODITIES_WITH_KIND_SQL}), latest AS (
    SELECT underlying, round_even(arg_max(yoy_change_pct, date), 1) AS yoy
    FROM facts WHERE kind = 'continuous' AND yoy_change_pct IS NOT NULL GROUP BY underlying
)
SELECT lower(brand) AS brand, count(*) AS product_count,
       count(*) FILTER (primary_commodity_exposure <> 'Other') AS exposed_count, avg(coalesce(yoy, 0)) AS cost_yoy_pct
FROM dim_product LEFT JOIN latest ON underlying = primary_commodity_exposure
GROUP BY lower(brand)
"""

# All periods between a series' first and last, less those it has, in runs.
SERIES_GAPS_SQL = f"""
WITH own AS (
    SELECT 'price' AS source, ticker AS series, date, INTERVAL 7 DAY AS step FROM ({WEEKLY_CLOSE_SQL})
    UNION ALL SELECT 'cpi', idbank, date, INTERVAL 1 MONTH FROM ({CLEAN_CPI_OBSERVATIONS_SQL})
    UNION ALL SELECT 'fx', currency, date, INTERVAL 1 MONTH FROM ({FACT_FX_SQL})
), due AS (
    SELECT source, series, unnest(generate_series(min(date)::TIMESTAMP, max(date)::TIMESTAMP, any_value(step)))::DATE AS date
    FROM own GROUP BY source, series
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, series ORDER BY date) AS n FROM due
), missing AS (
    SELECT *, n - row_number() OVER (PARTITION BY source, series ORDER BY date) AS run
    FROM numbered ANTI JOIN own USING (source, series, date)
)
SELECT source, series, min(date) AS first_missing, max(date) AS last_missing, count(*) AS n_missing
FROM missing GROUP BY source, series, run
"""
