"""Domain constants, shipped as overridable defaults.

Every operator that uses one of these takes it as a keyword argument, so callers can pass their
own rules, thresholds or labels.
"""

from __future__ import annotations

# Commodity-exposure keywords, matched as substrings of the lower-cased first product category.
# Rules are tried in this order and the first match wins; anything else (or a null category) is
# OTHER_EXPOSURE. Accents matter: 'café' and 'céréal' are matched as written.
EXPOSURE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Cocoa", ("chocolate", "cacao", "cocoa")),
    ("Coffee", ("coffee", "café")),
    ("Sugar", ("sugar", "sucre", "confiture", "bonbon", "candy")),
    ("Wheat", ("bread", "pain", "cereal", "céréal", "flour", "farine", "wheat", "biscuit")),
)
OTHER_EXPOSURE = "Other"
EXPOSURE_LABELS: tuple[str, ...] = ("Cocoa", "Coffee", "Sugar", "Wheat", "Other")

# Risk bands on a YoY % rounded to one decimal: strictly above 30 Critical, above 10 High,
# above 0 Moderate, otherwise Low.
RISK_BANDS: tuple[tuple[float, str], ...] = ((30.0, "Critical"), (10.0, "High"), (0.0, "Moderate"))
RISK_FLOOR_LABEL = "Low"

# A commodity more than this % above the year before is a price shock: the start of the band High.
SHOCK_YOY_PCT = 10.0

# Forecasts look this many months ahead, and need this many past pairs of months.
FORECAST_MONTHS = 6
FORECAST_PAIRS = 12

# Instants (UTC) for which past squeeze scores are rebuilt: the first days of twelve months.
BACKTEST_VINTAGES: tuple[str, ...] = tuple(f"{2025 + m // 12}-{m % 12 + 1:02d}-01 00:00:00" for m in range(6, 18))

# Underlyings every price feed must cover, and the three headline prices of the report.
REQUIRED_UNDERLYINGS: tuple[str, ...] = ("Cocoa", "Coffee", "Sugar", "Wheat")
HEADLINE_PRICES: tuple[tuple[str, str], ...] = (
    ("cocoa_usd_t", "Cocoa"),
    ("coffee_usd_lb", "Coffee"),
    ("wheat_usd_bu", "Wheat"),
)

# The euro reference rate used as "the" exchange rate of the marts, and its plausible range.
BASE_CURRENCY = "USD"
FX_LABEL = "EUR/USD"
# Currency the reference rates are quoted against (units of a currency per one of these).
RATE_DENOMINATOR = "EUR"
FX_PLAUSIBLE_RANGE = (0.85, 1.30)

# The CPI category whose series feed the headline inflation cards.
HEADLINE_CPI_CATEGORY = "All Items"
DEFAULT_DRILLDOWN_CATEGORY = "Coffee, Tea, Cocoa"

# Instrument kinds.
CONTINUOUS_KIND = "continuous"

# Window lengths, in rows of the series (rows, not calendar periods: gaps are not filled).
WEEKS_PER_YEAR = 52
MONTHS_PER_YEAR = 12
ROLLING_WEEKS = 13
MOMENTUM_WEEKS = 16
MOMENTUM_HORIZONS = (4, 12)
FX_CONTEXT_MONTHS = 3

# History window of the extracts: trailing three years before the as-of date, bounds inclusive.
HISTORY_DAYS = 1095
DEFAULT_AS_OF = "2026-06-30"

# Product catalogue defaults.
DEFAULT_COUNTRY_TAG = "en:france"
DEFAULT_TOP_PRODUCTS = 250
SAMPLE_BRANDS = 5
MISSING_ORIGIN = "Unknown"
