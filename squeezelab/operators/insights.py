"""Report panels over the facts and marts: latest values, rankings, matrices and risk rows.

Every panel is an aggregation or a window over keyed rows; "top one" picks are global top-1
aggregations (`max_by` over a struct key), which Spark plans as a partial aggregation on every
task and a final one on a single row per task, never a global sort of the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squeezelab.defaults import (
    BASE_CURRENCY,
    CONTINUOUS_KIND,
    DEFAULT_COUNTRY_TAG,
    DEFAULT_DRILLDOWN_CATEGORY,
    DEFAULT_TOP_PRODUCTS,
    FX_CONTEXT_MONTHS,
    FX_LABEL,
    HEADLINE_CPI_CATEGORY,
    HEADLINE_PRICES,
    MONTHS_PER_YEAR,
    OTHER_EXPOSURE,
    RATE_DENOMINATOR,
    RISK_BANDS,
    SAMPLE_BRANDS,
)
from squeezelab.functions import direction, format_period, risk_level, round_half_even, safe_pct
from squeezelab.operators.combine import side_by_side
from squeezelab.operators.marts import continuous_series
from squeezelab.operators.timeseries import latest_non_null, latest_row, series_window

# ------------------------------------------------------------------ latest values


def latest_commodity_yoy(facts: DataFrame) -> DataFrame:
    """Per ticker, its latest row with a YoY: ticker, underlying, date, price_usd, yoy_change_pct.

    Tickers that never have a YoY are absent. Extra input columns (kind) are carried along.
    """
    extra = [c for c in ("kind",) if c in facts.columns]
    rows = facts.where(F.col("yoy_change_pct").isNotNull())
    picked = latest_row(rows, ["ticker"], ["underlying", "price_usd", "yoy_change_pct", *extra])
    return picked.select("ticker", "underlying", "date", "price_usd", "yoy_change_pct", *extra)


def latest_inflation_yoy(inflation: DataFrame) -> DataFrame:
    """Per CPI series, its latest row with a YoY: idbank, category, date, cpi_index, yoy_inflation_pct."""
    rows = inflation.where(F.col("yoy_inflation_pct").isNotNull())
    picked = latest_row(rows, ["idbank"], ["category", "cpi_index", "yoy_inflation_pct"])
    return picked.select("idbank", "category", "date", "cpi_index", "yoy_inflation_pct")


def latest_fact_values(facts: DataFrame) -> DataFrame:
    """Per ticker, each fact column's own latest non-null value; date = the ticker's latest date."""
    values = ["price_usd", "wow_change_pct", "yoy_change_pct", "rolling_13w_avg"]
    out = latest_non_null(facts, ["ticker"], values)
    return out.select("ticker", "date", *values)


def latest_squeeze(pressure: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (idbank, commodity) and columns `by`: latest non-null score, commodity YoY and CPI YoY, each separately."""
    values = ["cost_squeeze_score", "commodity_yoy_pct", "yoy_inflation_pct"]
    out = latest_non_null(pressure, [*by, "idbank", "commodity"], values + ["inflation_category"])
    return out.select(*by, "idbank", "inflation_category", "commodity", "date", *values)


# ------------------------------------------------------------------ matrices and bins


def complete_matrix(cells: DataFrame, value: str) -> DataFrame:
    """Every (inflation_category, commodity) pair of the labels in `cells`; `value` is 0 where none.

    `cells` holds one row per pair that has data. Both axes are distinct label lists, bounded by
    the category and commodity catalogues rather than by the rows behind the cells, so the cells
    are gathered into a single row (two sorted axes and a map from pair to value) and the grid is
    generated from that row by exploding the two axes. No join is involved.
    """
    pair = F.struct("inflation_category", "commodity")
    packed = cells.agg(
        F.array_sort(F.collect_set("inflation_category")).alias("_y"),
        F.array_sort(F.collect_set("commodity")).alias("_x"),
        F.map_from_entries(F.collect_list(F.struct(pair, F.col(value)))).alias("_cells"),
    )
    grid = packed.select(F.explode("_y").alias("inflation_category"), "_x", "_cells").select(
        "inflation_category", F.explode("_x").alias("commodity"), "_cells"
    )
    return grid.select(
        "inflation_category",
        "commodity",
        F.coalesce(F.try_element_at(F.col("_cells"), pair), F.lit(0.0)).alias(value),
    )


def squeeze_matrix_mean(pressure: DataFrame) -> DataFrame:
    """Category × commodity mean score over all history and series; 0 where a pair has no rows."""
    means = pressure.groupBy("inflation_category", "commodity").agg(
        F.avg("cost_squeeze_score").alias("mean_score")
    )
    return complete_matrix(means, "mean_score")


def squeeze_matrix_latest(latest: DataFrame) -> DataFrame:
    """Category × commodity mean of the pairs' latest scores (nulls ignored); 0 where none."""
    means = latest.groupBy("inflation_category", "commodity").agg(
        F.avg("cost_squeeze_score").alias("latest_score")
    )
    return complete_matrix(means, "latest_score")


def yoy_heatmap(facts: DataFrame) -> DataFrame:
    """Non-null weekly YoY per underlying and calendar month ('yyyy-MM'): sum, mean and count."""
    rows = facts.where(F.col("yoy_change_pct").isNotNull())
    return rows.groupBy("underlying", format_period("date", "month").alias("month")).agg(
        F.sum("yoy_change_pct").alias("yoy_sum"),
        F.avg("yoy_change_pct").alias("yoy_mean"),
        F.count("yoy_change_pct").alias("yoy_count"),
    )


# ------------------------------------------------------------------ pressure views


def list_categories(pressure: DataFrame) -> DataFrame:
    """Distinct CPI categories of the pressure mart, as written."""
    return pressure.select("inflation_category").distinct()


def category_drilldown(pressure: DataFrame, category: str = DEFAULT_DRILLDOWN_CATEGORY) -> DataFrame:
    """One category's commodity YoY, CPI YoY and score by date, series and commodity."""
    return pressure.where(F.col("inflation_category") == F.lit(category)).select(
        "date", "idbank", "commodity", "commodity_yoy_pct", "yoy_inflation_pct", "cost_squeeze_score"
    )


def pass_through_points(pressure: DataFrame) -> DataFrame:
    """Rows with both YoY values, labelled pass_through (CPI above cost), squeeze or neutral."""
    rows = pressure.where(F.col("commodity_yoy_pct").isNotNull() & F.col("yoy_inflation_pct").isNotNull())
    regime = (
        F.when(F.col("yoy_inflation_pct") > F.col("commodity_yoy_pct"), "pass_through")
        .when(F.col("yoy_inflation_pct") < F.col("commodity_yoy_pct"), "squeeze")
        .otherwise("neutral")
    )
    return rows.select(
        "date", "idbank", "inflation_category", "commodity", "commodity_yoy_pct", "yoy_inflation_pct",
        regime.alias("regime"),
    )


def yoy_trend_series(inflation: DataFrame) -> DataFrame:
    """Long-form CPI YoY points for trend lines, without null points."""
    return inflation.where(F.col("yoy_inflation_pct").isNotNull()).select(
        "idbank", "category", "date", "yoy_inflation_pct"
    )


def commodity_cpi_correlation(pressure: DataFrame, min_months: int = 3) -> DataFrame:
    """Pearson correlation of commodity YoY and CPI YoY per (idbank, commodity).

    Over rows where both exist; null with fewer than `min_months` rows or a constant column.
    """
    rows = pressure.where(F.col("commodity_yoy_pct").isNotNull() & F.col("yoy_inflation_pct").isNotNull())
    agg = rows.groupBy("idbank", "commodity").agg(
        F.count(F.lit(1)).alias("n_months"),
        F.corr("commodity_yoy_pct", "yoy_inflation_pct").alias("_r"),
        F.stddev_pop("commodity_yoy_pct").alias("_sx"),
        F.stddev_pop("yoy_inflation_pct").alias("_sy"),
    )
    ok = (F.col("n_months") >= min_months) & (F.col("_sx") > 0) & (F.col("_sy") > 0) & ~F.isnan("_r")
    return agg.select("idbank", "commodity", "n_months", F.when(ok, F.col("_r")).alias("correlation"))


def pass_through_lag(pressure: DataFrame, max_lag: int = MONTHS_PER_YEAR, min_months: int = MONTHS_PER_YEAR) -> DataFrame:
    """Per (idbank, commodity): the lag at which commodity YoY best tracks CPI YoY, and that correlation.

    Costs reach shelf prices with a delay. For every lag k from 0 to `max_lag`, CPI YoY is paired
    with the commodity YoY k rows earlier in the pair's monthly run of the pressure mart (rows, not
    calendar months, as everywhere) and their Pearson correlation is taken over the rows where both
    exist. A lag counts only with at least `min_months` such rows and neither side constant. The
    best lag has the highest correlation, ties to the shorter lag; all three outputs are null when
    no lag counts. n_months is the number of paired rows at the best lag.

    One window per (idbank, commodity) builds the lagged columns and one aggregation on the same
    key folds them, so the pair's short run is shuffled once.
    """
    lags = range(max_lag + 1)
    y = F.col("yoy_inflation_pct")
    w = series_window(["idbank", "commodity"])
    shifted = pressure.select(
        "idbank", "commodity", y.alias("_y"), *[F.lag("commodity_yoy_pct", k).over(w).alias(f"_x{k}") for k in lags]
    )
    aggs = []
    for k in lags:
        x = F.col(f"_x{k}")
        both = x.isNotNull() & F.col("_y").isNotNull()
        aggs += [
            F.count(F.when(both, F.lit(1))).alias(f"_n{k}"),
            F.corr(x, F.col("_y")).alias(f"_r{k}"),
            F.stddev_pop(F.when(both, x)).alias(f"_sx{k}"),
            F.stddev_pop(F.when(both, F.col("_y"))).alias(f"_sy{k}"),
        ]
    folded = shifted.groupBy("idbank", "commodity").agg(*aggs)

    def candidate(k: int) -> Column:
        ok = (F.col(f"_n{k}") >= min_months) & (F.col(f"_sx{k}") > 0) & (F.col(f"_sy{k}") > 0) & ~F.isnan(f"_r{k}")
        return F.when(ok, F.struct(F.col(f"_r{k}").alias("r"), F.lit(-k).alias("neg_lag"), F.col(f"_n{k}").alias("n")))

    valid = F.filter(F.array(*[candidate(k) for k in lags]), lambda c: c.isNotNull())
    best = F.array_max(valid)
    return folded.select(
        "idbank",
        "commodity",
        (-best["neg_lag"]).cast("long").alias("best_lag_months"),
        best["r"].alias("correlation"),
        best["n"].alias("n_months"),
    )


def fx_adjusted_pressure(
    pressure: DataFrame,
    series: DataFrame,
    fx: DataFrame,
    usd: str = BASE_CURRENCY,
    denominator: str = RATE_DENOMINATOR,
    months: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """The squeeze score with the commodity YoY measured in each CPI series' own currency.

    Commodity prices are quoted in USD, while a CPI series measures prices in its own currency, so
    a dollar rally alone can look like cost pressure. The month's commodity price is converted with
    the monthly mean reference rates: price_usd * (currency per EUR) / (USD per EUR), where a euro
    series uses 1 for its own rate and a dollar series keeps the USD price. commodity_local_yoy_pct
    is the % change of that local price against `months` rows earlier in the (series, commodity)
    run of the pressure mart (rows, not calendar months, as everywhere). fx_adjusted_score = local
    YoY - CPI YoY, each null counted as 0 like the squeeze score. A month without the needed
    rates has a null local price.

    The currency lookup joins on the series id and the rates on (currency, month), both small
    dimension-sized sides; the window runs per (series, commodity), one short monthly run.
    """
    currencies = series.select("idbank", "currency")
    rates = fx.select("currency", "date", F.col("fx_rate").alias("_local_per_unit"))
    rows = pressure.join(currencies, "idbank", "inner").join(rates, ["currency", "date"], "left")
    usd_price = F.col("commodity_price_usd")
    local = (
        F.when(F.col("currency") == F.lit(usd), usd_price)
        .when(F.col("currency") == F.lit(denominator), F.try_divide(usd_price, F.col("fx_eur_usd")))
        .otherwise(F.try_divide(usd_price * F.col("_local_per_unit"), F.col("fx_eur_usd")))
    )
    priced = rows.withColumn("commodity_price_local", local)
    w = series_window(["idbank", "commodity"])
    local_yoy = safe_pct(F.col("commodity_price_local"), F.lag("commodity_price_local", months).over(w))
    out = priced.withColumn("commodity_local_yoy_pct", local_yoy)
    adjusted = F.coalesce(F.col("commodity_local_yoy_pct"), F.lit(0.0)) - F.coalesce(
        F.col("yoy_inflation_pct"), F.lit(0.0)
    )
    return out.select(
        "date", "idbank", "inflation_category", "commodity", "currency", "commodity_price_usd",
        "commodity_price_local", "commodity_local_yoy_pct", "yoy_inflation_pct", "cost_squeeze_score",
        adjusted.alias("fx_adjusted_score"),
    )


# ------------------------------------------------------------------ top picks


def first_by(df: DataFrame, order: Sequence[Column], columns: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per group (or overall), the columns of the row that sorts first by the `order` key.

    One aggregation, `min` over a struct that leads with the ordering key: each task keeps its own
    best row in the partial step, so only one row per task and group crosses the shuffle, however
    hot a group is. Rows are compared field by field, nulls first, so callers put an `IS NULL` flag
    ahead of a nullable key to rank nulls last. An empty input gives no row.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in columns])
    best = df.groupBy(*group).agg(F.min(packed).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select(*group, *[F.col(f"_b.{c}").alias(c) for c in columns])


def _pair_fields(score_order: Column) -> tuple[list[Column], list[str]]:
    return [score_order, F.col("idbank"), F.col("commodity")], [
        "idbank", "inflation_category", "commodity", "cost_squeeze_score", "commodity_yoy_pct",
        "yoy_inflation_pct",
    ]


def _pair_output(df: DataFrame) -> DataFrame:
    return df.select(
        "idbank",
        F.col("inflation_category").alias("category"),
        "commodity",
        F.col("cost_squeeze_score").alias("score"),
        "commodity_yoy_pct",
        F.col("yoy_inflation_pct").alias("inflation_yoy_pct"),
    )


def top_pressure(latest: DataFrame) -> DataFrame:
    """The pair with the highest latest score, even if negative; ties to the smallest (idbank, commodity)."""
    rows = latest.where(F.col("cost_squeeze_score").isNotNull())
    order, cols = _pair_fields(-F.col("cost_squeeze_score"))
    return _pair_output(first_by(rows, order, cols))


def top_relief(latest: DataFrame) -> DataFrame:
    """The pair with the lowest latest score below zero, if any; ties to the smallest (idbank, commodity)."""
    rows = latest.where(F.col("cost_squeeze_score") < 0)
    order, cols = _pair_fields(F.col("cost_squeeze_score"))
    return _pair_output(first_by(rows, order, cols))


def country_top_pressure(latest: DataFrame, series: DataFrame) -> DataFrame:
    """Per country, the series and commodity with the highest latest score (ties to the smallest pair)."""
    rows = latest.where(F.col("cost_squeeze_score").isNotNull()).join(
        series.select("idbank", "country"), "idbank", "inner"
    )
    order = [-F.col("cost_squeeze_score"), F.col("idbank"), F.col("commodity")]
    return first_by(rows, order, ["idbank", "commodity", "cost_squeeze_score"], group=["country"])


def _leader_laggard(df: DataFrame, key: str, value: str, payload: Sequence[str], names: dict[str, str]) -> DataFrame:
    """One row: the highest and the lowest `value` (nulls ranked last in both), ties to the smallest key."""
    carried = [key, *payload]
    fields = [F.col(c).alias(f"_p{i}") for i, c in enumerate(carried)]
    nulls_last = F.col(value).isNull().alias("_n")
    hi = F.struct(nulls_last, (-F.col(value)).alias("_v"), F.col(key).alias("_k"), *fields)
    lo = F.struct(nulls_last, F.col(value).alias("_v"), F.col(key).alias("_k"), *fields)
    best = df.agg(F.min(hi).alias("_hi"), F.min(lo).alias("_lo")).where(F.col("_hi").isNotNull())
    cols = [
        F.col(side).getField(f"_p{i}").alias(names[c].format(prefix))
        for side, prefix in (("_hi", "leader"), ("_lo", "laggard"))
        for i, c in enumerate(carried)
    ]
    return best.select(*cols)


def commodity_regime(latest_yoy: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """One row: underlyings with the highest and lowest latest YoY of their continuous series."""
    rows = continuous_series(latest_yoy, instruments).where(F.col("yoy_change_pct").isNotNull())
    return _leader_laggard(
        rows, "underlying", "yoy_change_pct", ["yoy_change_pct"],
        {"underlying": "{}", "yoy_change_pct": "{}_yoy_pct"},
    )


def momentum_leaders(momentum: DataFrame) -> DataFrame:
    """One row: tickers with the highest and lowest latest 12-week change, with their 4-week change.

    Each change takes the ticker's latest non-null value; nulls rank last; ties to the smallest ticker.
    """
    latest = latest_non_null(momentum, ["ticker"], ["change_4w_pct", "change_12w_pct"])
    return _leader_laggard(
        latest, "ticker", "change_12w_pct", ["change_4w_pct", "change_12w_pct"],
        {"ticker": "{}", "change_4w_pct": "{}_change_4w_pct", "change_12w_pct": "{}_change_12w_pct"},
    )


# ------------------------------------------------------------------ headline figures


def fx_context(fx: DataFrame, months: int = FX_CONTEXT_MONTHS) -> DataFrame:
    """Per currency: latest monthly rate and its % change against `months` month rows earlier."""
    base = F.lag("fx_rate", months).over(series_window(["currency"]))
    with_base = fx.withColumn("_chg", safe_pct(F.col("fx_rate"), base))
    latest = latest_row(with_base, ["currency"], ["fx_rate", "_chg"])
    return latest.select(
        "currency", "date", F.col("fx_rate").alias("latest"), F.col("_chg").alias("change_3m_pct")
    )


def _latest_value(value: Column, when: Column, order: str = "date") -> Column:
    return F.max_by(value, F.when(when & value.isNotNull(), F.col(order)))


def headline_kpis(fx: DataFrame, facts: DataFrame, instruments: DataFrame | None = None, currency: str = BASE_CURRENCY, prices=HEADLINE_PRICES) -> DataFrame:
    """One row: latest base-currency monthly rate and the latest weekly continuous prices; 0 if absent."""
    fx_row = fx.agg(
        F.coalesce(_latest_value(F.col("fx_rate"), F.col("currency") == currency), F.lit(0.0)).alias("fx_eur_usd")
    )
    cont = continuous_series(facts, instruments)
    price_row = cont.agg(
        *[
            F.coalesce(_latest_value(F.col("price_usd"), F.col("underlying") == u), F.lit(0.0)).alias(name)
            for name, u in prices
        ]
    )
    return side_by_side([fx_row, price_row])


def kpi_cards(
    fx: DataFrame,
    inflation: DataFrame,
    facts: DataFrame,
    instruments: DataFrame | None = None,
    currency: str = BASE_CURRENCY,
    cpi_category: str = HEADLINE_CPI_CATEGORY,
    fx_label: str = FX_LABEL,
) -> DataFrame:
    """Level, same-row YoY and direction for the FX rate, each headline CPI series and each commodity."""
    fx_rows = fx.where((F.col("currency") == currency) & F.col("fx_rate").isNotNull())
    fx_card = latest_row(fx_rows, ["currency"], ["fx_rate", "yoy_change_pct"]).select(
        F.lit(fx_label).alias("label"), "date", F.col("fx_rate").alias("level"), F.col("yoy_change_pct").alias("yoy_pct")
    )
    cpi_rows = inflation.where((F.col("category") == cpi_category) & F.col("yoy_inflation_pct").isNotNull())
    cpi_cards = latest_row(cpi_rows, ["idbank"], ["cpi_index", "yoy_inflation_pct"]).select(
        F.col("idbank").alias("label"), "date", F.col("cpi_index").alias("level"), F.col("yoy_inflation_pct").alias("yoy_pct")
    )
    price_rows = continuous_series(facts, instruments).where(F.col("price_usd").isNotNull())
    price_cards = latest_row(price_rows, ["ticker"], ["underlying", "price_usd", "yoy_change_pct"]).select(
        F.col("underlying").alias("label"), "date", F.col("price_usd").alias("level"), F.col("yoy_change_pct").alias("yoy_pct")
    )
    cards = fx_card.unionByName(cpi_cards).unionByName(price_cards)
    return cards.select(
        "label", "date", "level", "yoy_pct", direction("yoy_pct").alias("direction"), F.abs("yoy_pct").alias("abs_change")
    )


def source_coverage(facts: DataFrame, inflation: DataFrame, fx: DataFrame, currency: str = BASE_CURRENCY) -> DataFrame:
    """One row: latest dates carrying a YoY (commodities, CPI), latest base-currency FX month and its count."""
    comm = facts.agg(F.max(F.when(F.col("yoy_change_pct").isNotNull(), F.col("date"))).alias("commodities_as_of"))
    infl = inflation.agg(F.max(F.when(F.col("yoy_inflation_pct").isNotNull(), F.col("date"))).alias("inflation_as_of"))
    usd = fx.where(F.col("currency") == currency).agg(
        F.max("date").alias("fx_as_of"), F.count(F.lit(1)).alias("fx_points")
    )
    return side_by_side([comm, infl, usd])


def series_freshness(clean_bars: DataFrame, clean_cpi: DataFrame, clean_fx: DataFrame) -> DataFrame:
    """Per series of the three clean inputs: latest observation date and row count."""
    def fresh(df: DataFrame, source: str, key: str, date: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("series")).agg(
            F.max(date).alias("last_date"), F.count(F.lit(1)).alias("n_rows")
        ).select(F.lit(source).alias("source"), "series", "last_date", "n_rows")

    return (
        fresh(clean_bars, "price", "ticker", "bar_date")
        .unionByName(fresh(clean_cpi, "cpi", "idbank", "date"))
        .unionByName(fresh(clean_fx, "fx", "currency", "date"))
    )


# ------------------------------------------------------------------ products and risk


def exposure_counts(dim_product: DataFrame) -> DataFrame:
    """Products (non-null product_id) per commodity exposure."""
    return dim_product.groupBy(F.col("primary_commodity_exposure").alias("commodity")).agg(
        F.count("product_id").alias("product_count")
    )


def sample_brands(dim_product: DataFrame, n: int = SAMPLE_BRANDS) -> DataFrame:
    """Per exposure, the first `n` distinct non-null brands in ascending product_id order, joined by ', '.

    A brand's position is its smallest product_id (its first occurrence). Positions are one
    aggregation per (exposure, brand); the top `n` per exposure is a row_number limit that Spark
    applies on both sides of the shuffle, so a huge exposure never ships more than `n` brands per
    task. Exposures without any brand get an empty string.
    """
    exposure = F.col("primary_commodity_exposure")
    firsts = (
        dim_product.where(F.col("brand").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(exposure.alias("commodity"), "brand")
        .agg(F.min("product_id").alias("_pos"))
    )
    w = Window.partitionBy("commodity").orderBy(F.col("_pos"), F.col("brand"))
    top = firsts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    joined = top.groupBy("commodity").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_rn", "brand"))), lambda x: x["brand"]), ", "
        ).alias("sample_brands")
    )
    groups = dim_product.select(exposure.alias("commodity")).distinct()
    return groups.join(joined, "commodity", "left").select(
        "commodity", F.coalesce("sample_brands", F.lit("")).alias("sample_brands")
    )


def exposure_yoy(latest_yoy: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """Latest YoY change of each commodity's continuous series, rounded half to even to one decimal."""
    return (
        continuous_series(latest_yoy, instruments)
        .groupBy(F.col("underlying").alias("commodity"))
        .agg(round_half_even(F.max_by("yoy_change_pct", "date"), 1).alias("commodity_yoy_pct"))
    )


def risk_table(
    dim_product: DataFrame,
    latest_yoy: DataFrame,
    instruments: DataFrame | None = None,
    n_brands: int = SAMPLE_BRANDS,
    bands=RISK_BANDS,
) -> DataFrame:
    """Per exposure: product count, sample brands, latest continuous YoY (0 if none) and risk band.

    The YoY is rounded half to even to one decimal before banding, so 30.04 is High.
    """
    counts = exposure_counts(dim_product)
    brands = sample_brands(dim_product, n_brands)
    return (
        counts.join(brands, "commodity", "left")
        .join(exposure_yoy(latest_yoy, instruments), "commodity", "left")
        .select("commodity", "product_count", "sample_brands", F.coalesce("commodity_yoy_pct", F.lit(0.0)).alias("commodity_yoy_pct"))
        .withColumn("risk_level", risk_level("commodity_yoy_pct", bands))
    )


def exposed_products(risk: DataFrame, other: str = OTHER_EXPOSURE) -> DataFrame:
    """Risk rows of real commodity exposures (without the Other group)."""
    return risk.where(F.col("commodity") != F.lit(other)).select("commodity", "product_count", "commodity_yoy_pct")


def top_products(products: DataFrame, country_tag: str = DEFAULT_COUNTRY_TAG, n: int = DEFAULT_TOP_PRODUCTS) -> DataFrame:
    """The `n` most popular products whose country tags contain `country_tag`, ties by code.

    A top-n report: each task keeps its own best `n` rows and one task merges them.
    """
    sold = products.where(F.array_contains(F.col("countries_tags"), country_tag))
    return sold.orderBy(F.col("popularity_key").desc(), F.col("code").asc()).limit(n).select(
        "code", "product_name", "brand", "popularity_key"
    )


# ------------------------------------------------------------------ chart series


def _field_getter(name: str):
    return lambda x: x[name]


def series_arrays(df: DataFrame, keys: Sequence[str], values: Sequence[str], names: Sequence[str] | None = None) -> DataFrame:
    """Each series packed as date-ordered parallel arrays: `dates` ('yyyy-MM-dd') plus one per value.

    Struct elements keep nulls in place, so the arrays stay aligned.
    """
    names = list(names or values)
    packed = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("date", *values))).alias("_s"))
    return packed.select(
        *keys,
        F.transform("_s", lambda x: F.date_format(x["date"], "yyyy-MM-dd")).alias("dates"),
        *[F.transform("_s", _field_getter(v)).alias(n) for v, n in zip(values, names)],
    )


def rebased_index(series: DataFrame, keys: Sequence[str], value: str = "price_usd", base_month: str | None = None) -> DataFrame:
    """Each series rebased to 100 at its base month: value / base value * 100 (`index_100`).

    Price levels of different commodities carry different units (per tonne, per pound, per
    bushel), so only rebased series can share one chart. The base is the series' first row with a
    value, or its row of the month `base_month` ('yyyy-MM') when given; the index is null without a
    base or with a zero base. One window per series, over its whole (short, monthly) run.
    """
    whole = Window.partitionBy(*keys)
    has_value = F.col(value).isNotNull()
    if base_month is None:
        base = F.min_by(F.col(value), F.when(has_value, F.col("date"))).over(whole)
    else:
        in_base = has_value & (format_period("date", "month") == F.lit(base_month))
        base = F.max(F.when(in_base, F.col(value))).over(whole)
    return series.withColumn("index_100", F.try_divide(F.col(value), base) * F.lit(100.0))


def rebased_price_index(monthly_valid: DataFrame, instruments: DataFrame | None = None, base_month: str | None = None) -> DataFrame:
    """Monthly continuous price series per underlying rebased to 100 at their first (or a given) month."""
    rows = continuous_series(monthly_valid, instruments).select("underlying", "date", "price_usd")
    return rebased_index(rows, ["underlying"], "price_usd", base_month)


def price_series_arrays(monthly_valid: DataFrame, instruments: DataFrame | None = None) -> DataFrame:
    """Monthly continuous price series per underlying as date-ordered `dates` / `prices` arrays."""
    rows = continuous_series(monthly_valid, instruments)
    return series_arrays(rows, ["underlying"], ["price_usd"], ["prices"])


def momentum_panel(momentum: DataFrame) -> DataFrame:
    """Per ticker: dates, prices and weekly change (2 decimals) arrays plus the latest 4/12-week change."""
    rows = momentum.withColumn("_wow", round_half_even("wow_change_pct", 2))
    arrays = series_arrays(rows, ["ticker"], ["price_usd", "_wow"], ["prices", "wow_pct"])
    last = latest_row(momentum, ["ticker"], ["change_4w_pct", "change_12w_pct"]).select(
        "ticker",
        round_half_even("change_4w_pct", 1).alias("change_4w"),
        round_half_even("change_12w_pct", 1).alias("change_12w"),
    )
    return arrays.join(last, "ticker", "inner").select("ticker", "dates", "prices", "wow_pct", "change_4w", "change_12w")
