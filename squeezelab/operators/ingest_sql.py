"""DuckDB statements of what the ingest operators compute, over the raw tables as views.

Written independently of the Spark code, as executable specifications: the test suite runs each
statement on DuckDB and compares its rows with the Spark operator's. Each constant is a complete
SELECT; later statements embed earlier ones as CTEs.
"""

# One price per (ticker, bar day), latest received valid bar, ties to the largest close.
CLEAN_PRICE_BARS_SQL = """
WITH parsed AS (
    SELECT b.ticker, b.received_at,
           CASE WHEN regexp_full_match(substr(b.bar_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(b.bar_time, 1, 10), '%Y-%m-%d')::DATE END AS bar_date,
           CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close
    FROM price_bars b
), ranked AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.ticker, p.bar_date
                                   ORDER BY p.received_at DESC, p.close DESC) AS rn
    FROM parsed p
    WHERE p.bar_date IS NOT NULL AND p.close IS NOT NULL
)
SELECT r.ticker, i.underlying, i.kind, r.bar_date, r.close / i.price_divisor AS price_usd
FROM ranked r JOIN instruments i ON i.ticker = r.ticker
WHERE r.rn = 1
"""

# Raw bars dropped by the bar ingest, with the first failing reason.
PRICE_BAR_REJECTS_SQL = """
SELECT b.ticker, b.bar_time,
       CASE WHEN isnan(b.close) THEN NULL ELSE b.close END AS close,
       b.received_at,
       CASE WHEN NOT EXISTS (SELECT 1 FROM instruments i WHERE i.ticker = b.ticker) THEN 'unknown_ticker'
            WHEN NOT regexp_full_match(substr(b.bar_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              OR try_strptime(substr(b.bar_time, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_time'
            WHEN b.close IS NULL OR isnan(b.close) THEN 'null_price' END AS reason
FROM price_bars b
WHERE NOT EXISTS (SELECT 1 FROM instruments i WHERE i.ticker = b.ticker)
   OR NOT regexp_full_match(substr(b.bar_time, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(substr(b.bar_time, 1, 10), '%Y-%m-%d') IS NULL
   OR b.close IS NULL OR isnan(b.close)
"""

_FX_PARSED = """
SELECT currency, time_period, obs_value,
       CASE WHEN regexp_full_match(time_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(time_period, '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isnan(try_cast(trim(obs_value) AS DOUBLE)) THEN NULL
            ELSE try_cast(trim(obs_value) AS DOUBLE) END AS rate
FROM fx_rates
"""

# One rate per (currency, day); the smallest of different valid rates.
CLEAN_FX_RATES_SQL = f"""
WITH parsed AS ({_FX_PARSED})
SELECT currency, date, min(rate) AS rate
FROM parsed
WHERE date IS NOT NULL AND rate IS NOT NULL
GROUP BY currency, date
"""

# Landed FX rows dropped by the FX ingest.
FX_REJECTS_SQL = f"""
WITH parsed AS ({_FX_PARSED})
SELECT currency, time_period, obs_value,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM parsed
WHERE date IS NULL OR rate IS NULL
"""

_CPI_OBS = """
SELECT idbank, released_at, o.time_period AS time_period, o.obs_value AS obs_value,
       date_trunc('month', coalesce(
           CASE WHEN regexp_full_match(o.time_period, '[0-9]{4}-[0-9]{2}')
                THEN try_strptime(o.time_period, '%Y-%m') END,
           CASE WHEN regexp_full_match(o.time_period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(o.time_period, '%Y-%m-%d') END))::DATE AS date,
       try_cast(trim(o.obs_value) AS DOUBLE) AS num
FROM (SELECT idbank, released_at, unnest(obs) AS o FROM cpi_releases)
"""

# One current CPI value per listed series and month: latest release wins, NaN kept as null.
CLEAN_CPI_OBSERVATIONS_SQL = f"""
WITH obs AS ({_CPI_OBS}),
valid AS (
    SELECT o.idbank, o.released_at, o.date,
           CASE WHEN isnan(o.num) THEN NULL ELSE o.num END AS cpi_index
    FROM obs o
    WHERE o.date IS NOT NULL AND o.num IS NOT NULL
      AND o.idbank IN (SELECT idbank FROM cpi_series)
), ranked AS (
    SELECT v.*, row_number() OVER (PARTITION BY v.idbank, v.date
                                   ORDER BY v.released_at DESC, v.cpi_index DESC NULLS LAST) AS rn
    FROM valid v
)
SELECT r.idbank, s.category, r.date, r.cpi_index
FROM ranked r JOIN cpi_series s ON s.idbank = r.idbank
WHERE r.rn = 1
"""

# CPI observations dropped by the CPI ingest.
CPI_REJECTS_SQL = f"""
WITH obs AS ({_CPI_OBS})
SELECT idbank, released_at, time_period, obs_value,
       CASE WHEN idbank NOT IN (SELECT idbank FROM cpi_series) THEN 'unlisted_series'
            WHEN date IS NULL THEN 'bad_period'
            ELSE 'bad_value' END AS reason
FROM obs
WHERE idbank NOT IN (SELECT idbank FROM cpi_series) OR date IS NULL OR num IS NULL
"""

_PRODUCT_LATEST = """
SELECT code, doc, popularity_key, countries_tags
FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified DESC, doc DESC) AS rn
    FROM product_docs
) WHERE rn = 1
"""

# One cleaned product per barcode (with the kept version's country tags); 'Unknown' origin
# only when the key is absent.
CLEAN_PRODUCTS_WITH_TAGS_SQL = f"""
WITH latest AS ({_PRODUCT_LATEST}),
parsed AS (
    SELECT code, popularity_key, countries_tags,
           doc ->> '_id' AS product_id,
           doc ->> 'product_name' AS product_name,
           trim(split_part(doc ->> 'brands', ',', 1), E' \\t\\n\\r') AS brand,
           trim(split_part(doc ->> 'categories', ',', 1), E' \\t\\n\\r') AS category,
           upper(doc ->> 'nutriscore_grade') AS nutriscore,
           CASE WHEN json_exists(doc, '$.origins') THEN doc ->> 'origins' ELSE 'Unknown' END AS origin_country
    FROM latest
)
SELECT code, product_id, product_name, brand, category, nutriscore, origin_country, popularity_key,
       countries_tags
FROM parsed
WHERE product_name IS NOT NULL AND brand IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT code, product_id, product_name, brand, category, nutriscore, origin_country, popularity_key
FROM ({CLEAN_PRODUCTS_WITH_TAGS_SQL})
"""
