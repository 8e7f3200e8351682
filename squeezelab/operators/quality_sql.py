"""DuckDB statements of what the data-quality checks report, over the raw tables as views."""

from squeezelab.operators.ingest_sql import (
    CLEAN_CPI_OBSERVATIONS_SQL,
    CLEAN_FX_RATES_SQL,
    CLEAN_PRICE_BARS_SQL,
    CLEAN_PRODUCTS_SQL,
)
from squeezelab.operators.marts_sql import (
    DIM_DATE_SQL,
    FACT_COMMODITIES_SQL,
    FACT_FX_SQL,
    FACT_INFLATION_SQL,
    MOMENTUM_SQL,
)

# Row count of every table a full refresh writes.
MART_COUNTS_SQL = f"""
SELECT 'fact_commodities' AS table_name, count(*)::BIGINT AS row_count FROM ({FACT_COMMODITIES_SQL})
UNION ALL SELECT 'fact_inflation', count(*)::BIGINT FROM ({FACT_INFLATION_SQL})
UNION ALL SELECT 'fact_fx', count(*)::BIGINT FROM ({FACT_FX_SQL})
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM ({DIM_DATE_SQL})
UNION ALL SELECT 'dim_product', count(*)::BIGINT FROM dim_product
UNION ALL SELECT 'mart_category_pressure', count(*)::BIGINT FROM mart_category_pressure
UNION ALL SELECT 'mart_momentum', count(*)::BIGINT FROM ({MOMENTUM_SQL})
"""

# Every refreshed table and clean input has rows (their columns are fixed by the statements).
TABLE_SHAPES_SQL = f"""
WITH counts AS (
    {MART_COUNTS_SQL}
    UNION ALL SELECT 'clean_price_bars', count(*)::BIGINT FROM ({CLEAN_PRICE_BARS_SQL})
    UNION ALL SELECT 'clean_fx_rates', count(*)::BIGINT FROM ({CLEAN_FX_RATES_SQL})
    UNION ALL SELECT 'clean_cpi_observations', count(*)::BIGINT FROM ({CLEAN_CPI_OBSERVATIONS_SQL})
    UNION ALL SELECT 'clean_products', count(*)::BIGINT FROM ({CLEAN_PRODUCTS_SQL})
)
SELECT 'shape' AS "check", table_name AS subject, row_count::VARCHAR AS observed, row_count > 0 AS passed
FROM counts
"""

# Minimum rate, price and index of the clean inputs.
POSITIVE_VALUES_SQL = f"""
WITH m AS (
    SELECT 'fx.rate' AS subject, min(rate) AS v FROM ({CLEAN_FX_RATES_SQL})
    UNION ALL SELECT 'price.price_usd', min(price_usd) FROM ({CLEAN_PRICE_BARS_SQL})
    UNION ALL SELECT 'cpi.cpi_index', min(cpi_index) FROM ({CLEAN_CPI_OBSERVATIONS_SQL})
)
SELECT 'positive' AS "check", subject, v::VARCHAR AS observed, coalesce(v > 0, false) AS passed FROM m
"""

# Clean price rows of each required underlying.
REQUIRED_UNDERLYINGS_SQL = f"""
WITH req(subject) AS (VALUES ('Cocoa'), ('Coffee'), ('Sugar'), ('Wheat')),
c AS (SELECT underlying, count(*) AS n FROM ({CLEAN_PRICE_BARS_SQL}) GROUP BY underlying)
SELECT 'required' AS "check", r.subject, coalesce(c.n, 0)::VARCHAR AS observed, coalesce(c.n, 0) > 0 AS passed
FROM req r LEFT JOIN c ON c.underlying = r.subject
"""

# Products whose exposure is not an accepted label.
EXPOSURE_LABELS_SQL = f"""
SELECT 'accepted' AS "check", 'dim_product.primary_commodity_exposure' AS subject,
       count(*)::VARCHAR AS observed, count(*) = 0 AS passed
FROM dim_product
WHERE primary_commodity_exposure IS NULL
   OR primary_commodity_exposure NOT IN ('Cocoa', 'Coffee', 'Sugar', 'Wheat', 'Other')
"""

# History depth: CPI categories, EUR/USD months and EUR/USD YoY values.
MIN_HISTORY_SQL = f"""
WITH n AS (
    SELECT 'cpi.categories' AS subject, count(DISTINCT category) AS v, 5 AS t FROM ({FACT_INFLATION_SQL})
    UNION ALL SELECT 'fx.months', count(*), 24 FROM ({FACT_FX_SQL}) WHERE currency = 'USD'
    UNION ALL SELECT 'fx.yoy', count(yoy_change_pct), 12 FROM ({FACT_FX_SQL}) WHERE currency = 'USD'
)
SELECT 'min_count' AS "check", subject, v::VARCHAR AS observed, v >= t AS passed FROM n
"""

# Latest continuous price per bounded underlying, and the latest EUR/USD rate, against their ranges.
LATEST_IN_RANGE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_PRICE_BARS_SQL}) WHERE kind = 'continuous'),
l AS (SELECT underlying, arg_max(price_usd, bar_date) AS v FROM c GROUP BY underlying),
fx AS (SELECT arg_max(rate, date) AS v FROM ({CLEAN_FX_RATES_SQL}) WHERE currency = 'USD')
SELECT 'latest_in_range' AS "check", l.underlying AS subject, l.v::VARCHAR AS observed,
       coalesce(l.v BETWEEN u.plausible_low AND u.plausible_high, false) AS passed
FROM l JOIN underlyings u ON u.underlying = l.underlying
WHERE u.plausible_low IS NOT NULL AND u.plausible_high IS NOT NULL
UNION ALL
SELECT 'latest_in_range', 'EUR/USD', v::VARCHAR, coalesce(v BETWEEN 0.85 AND 1.30, false) FROM fx
"""


# Malformed values at which a strict ingest stops: impossible rate dates, and given CPI periods and values that are none.
STRICT_INGEST_SQL = """
WITH given AS (
    SELECT o.time_period AS period, o.obs_value AS value
    FROM (SELECT idbank, unnest(obs) AS o FROM cpi_releases) JOIN cpi_series USING (idbank)
    WHERE o.time_period <> '' AND o.obs_value <> ''
), counts AS (
    SELECT 'fx.time_period' AS subject, count(*) AS n FROM fx_rates
    WHERE try_cast(time_period AS DATE) IS NULL OR NOT regexp_full_match(time_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    UNION ALL SELECT 'cpi.time_period', count(*) FROM given
    WHERE NOT regexp_full_match(period, '[0-9]{4}-[0-9]{2}(-[0-9]{2})?')
       OR try_cast(CASE WHEN length(period) = 7 THEN period || '-01' ELSE period END AS DATE) IS NULL
    UNION ALL SELECT 'cpi.obs_value', count(*) FROM given WHERE value <> 'NaN' AND try_cast(value AS DOUBLE) IS NULL
)
SELECT 'strict' AS "check", subject, n::VARCHAR AS observed, n = 0 AS passed FROM counts
"""
