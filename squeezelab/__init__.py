"""squeezelab: commodity-cost versus consumer-price analytics on Spark.

Reads landed market-data, central-bank, statistics-office and product-catalogue feeds; builds
dimension, fact and mart tables with period-over-period changes, rolling means, momentum and the
cost squeeze score (commodity YoY minus CPI YoY); and derives report panels, a JSON report and
data-quality checks. Everything is a composable DataFrame function.
"""

__version__ = "0.1.0"
