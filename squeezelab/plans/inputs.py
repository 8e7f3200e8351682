"""The composed inputs every job starts from: raw tables → clean inputs → facts → marts.

Each function builds a lazy plan over the raw tables in one folder; nothing runs until a job
writes or returns a result. Jobs that need several of these build them from the same raw scans,
so Catalyst sees one plan and prunes columns down to the Parquet readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squeezelab.operators import ingest, marts
from squeezelab.sources.tables import read_raw
from squeezelab.sources.sinks import stage


class RawInputs:
    """Lazy, memoised plans over the raw tables of one folder.

    Inputs named in `stored` (e.g. "facts") are written once as Parquet to the shared work folder
    when first used: a job that reads them in several separate Spark jobs (a size check, then the
    main query) then computes them once instead of once per job.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, stored: tuple[str, ...] = ()):
        self.spark = spark
        self.raw_dir = raw_dir
        self.stored = stored
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._memo:
            df = build()
            if name in self.stored:
                df = stage(df)
            self._memo[name] = df
        return self._memo[name]

    def raw(self, name: str) -> DataFrame:
        return self._get(f"raw:{name}", lambda: read_raw(self.spark, self.raw_dir, name))

    # clean inputs
    def clean_bars(self) -> DataFrame:
        return self._get("clean_bars", lambda: ingest.clean_price_bars(self.raw("price_bars"), self.raw("instruments")))

    def clean_fx(self) -> DataFrame:
        return self._get("clean_fx", lambda: ingest.clean_fx_rates(self.raw("fx_rates")))

    def clean_cpi(self) -> DataFrame:
        return self._get(
            "clean_cpi", lambda: ingest.clean_cpi_observations(self.raw("cpi_releases"), self.raw("cpi_series"))
        )

    def clean_products(self, keep: tuple[str, ...] = ()) -> DataFrame:
        return self._get(f"clean_products:{keep}", lambda: ingest.clean_products(self.raw("product_docs"), keep))

    # facts
    def weekly(self) -> DataFrame:
        """Weekly closes aggregated from the raw bars in one step (not through the daily clean bars)."""
        return self._get(
            "weekly", lambda: ingest.clean_weekly_close(self.raw("price_bars"), self.raw("instruments"))
        )

    def facts(self) -> DataFrame:
        """fact_commodities rows plus the contract `kind`, used to find continuous series."""
        return self._get("facts", lambda: marts.fact_commodities(self.weekly(), keep=("kind",)))

    def continuous_facts(self) -> DataFrame:
        """`facts` of the continuous series alone; the bars of dated contracts go before any aggregation."""

        def build() -> DataFrame:
            continuous = self.raw("instruments").where(F.col("kind") == marts.CONTINUOUS_KIND)
            bars = self.raw("price_bars").join(continuous.select("ticker"), "ticker", "left_semi")
            return marts.fact_commodities(ingest.clean_weekly_close(bars, continuous), keep=("kind",))

        return self._get("continuous_facts", build)

    def continuous_bars(self) -> DataFrame:
        """`clean_bars` of the continuous series alone, dropped from the raw bars before these are aggregated."""

        def build() -> DataFrame:
            continuous = self.raw("instruments").where(F.col("kind") == marts.CONTINUOUS_KIND)
            bars = self.raw("price_bars").join(continuous.select("ticker"), "ticker", "left_semi")
            return ingest.clean_price_bars(bars, continuous)

        return self._get("continuous_bars", build)

    def of_category(self, category: str) -> RawInputs:
        """These inputs with the CPI series of one category alone, so that no other release is read further."""
        series = self.raw("cpi_series").where(F.col("category") == category)
        narrowed = RawInputs(self.spark, self.raw_dir, self.stored)
        narrowed._memo["raw:cpi_series"] = series
        narrowed._memo["raw:cpi_releases"] = self.raw("cpi_releases").join(series.select("idbank"), "idbank", "left_semi")
        return narrowed

    def inflation(self) -> DataFrame:
        return self._get("inflation", lambda: marts.fact_inflation(self.clean_cpi()))

    def fx(self) -> DataFrame:
        return self._get("fx", lambda: marts.fact_fx(self.clean_fx()))

    # marts
    def pressure(self) -> DataFrame:
        return self._get(
            "pressure",
            lambda: marts.category_pressure(self.inflation(), self.continuous_facts(), self.fx(), self.raw("category_links")),
        )

    def momentum(self) -> DataFrame:
        return self._get("momentum", lambda: marts.momentum(self.facts()))

    def dim_product(self) -> DataFrame:
        return self._get("dim_product", lambda: marts.dim_product(self.clean_products()))

    def dim_date(self) -> DataFrame:
        return self._get("dim_date", lambda: marts.dim_date(self.clean_cpi(), self.weekly()))
