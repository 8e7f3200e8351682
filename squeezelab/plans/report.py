"""The dashboard report: a one-row summary and one strict JSON document of KPIs and chart payloads.

Every section is first reduced to exactly one (possibly null) row and the sections are put side
by side with a union and one global aggregation, so an empty section becomes a JSON null and no
join can erase or multiply the report. Chart payloads cover a bounded set of
series (continuous commodity series, the base-currency FX series, CPI categories), not every
contract or CPI series, so the document stays small however large the tables grow; the long-form
tables are the interface at scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.defaults import BASE_CURRENCY
from squeezelab.functions import format_period
from squeezelab.operators import insights
from squeezelab.operators.combine import side_by_side
from squeezelab.operators.marts import continuous_series
from squeezelab.operators.timeseries import monthly_last_valid


def one_row(df: DataFrame, name: str) -> DataFrame:
    """A 0-or-1-row frame as exactly one row holding a nullable struct column `name`."""
    return df.agg(F.max(F.struct(*[F.col(c) for c in df.columns])).alias(name))


def _dates_text(struct_col: str, fields: list[str]) -> Column:
    s = F.col(struct_col)
    return F.when(
        s.isNotNull(),
        F.struct(*[F.date_format(s.getField(f), "yyyy-MM-dd").alias(f) if f.endswith("_as_of") else s.getField(f).alias(f) for f in fields]),
    )


def report_summary(
    facts: DataFrame,
    inflation: DataFrame,
    pressure: DataFrame,
    fx: DataFrame,
    momentum: DataFrame | None,
    instruments: DataFrame | None = None,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """One row: top_pressure, top_relief, commodity_regime, fx_context, momentum and coverage.

    Each of the first five is null when its input is empty; "latest" is per table and key, so
    sections may refer to different months (coverage shows which).
    """
    latest = insights.latest_squeeze(pressure)
    pair = ["commodity", "category", "score", "commodity_yoy_pct", "inflation_yoy_pct", "idbank"]
    fx_ctx = insights.fx_context(fx.where(F.col("currency") == currency)).select("latest", "change_3m_pct")
    sections = [
        one_row(insights.top_pressure(latest).select(*pair), "top_pressure"),
        one_row(insights.top_relief(latest).select(*pair), "top_relief"),
        one_row(insights.commodity_regime(insights.latest_commodity_yoy(facts), instruments), "commodity_regime"),
        one_row(fx_ctx, "fx_context"),
    ]
    if momentum is not None:
        sections.append(one_row(insights.momentum_leaders(momentum), "momentum"))
    else:
        sections.append(sections[0].sparkSession.range(1).select(F.lit(None).alias("momentum")))
    sections.append(one_row(insights.source_coverage(facts, inflation, fx, currency), "coverage"))
    return side_by_side(sections)


def _keyed_map(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row: map<key, struct(values)> over all rows of `df` (one row per key)."""
    entries = F.collect_list(F.struct(F.col(key).alias("key"), F.struct(*[F.col(c) for c in value_cols]).alias("value")))
    return df.agg(F.map_from_entries(entries).alias("_m"))


def _sorted_pairs(df: DataFrame, label: str, value: str, name: str) -> DataFrame:
    """One row: {labels[], values[]} sorted ascending by value, then label."""
    items = F.array_sort(F.collect_list(F.struct(F.col(value).alias("v"), F.col(label).alias("l"))))
    return df.agg(
        F.struct(
            F.transform(items, lambda x: x["l"]).alias("labels"),
            F.transform(items, lambda x: x["v"]).alias("values"),
        ).alias(name)
    )


def report_payload(
    facts: DataFrame,
    inflation: DataFrame,
    pressure: DataFrame,
    fx: DataFrame,
    momentum: DataFrame | None,
    instruments: DataFrame,
    generated_at: Column | None = None,
    currency: str = BASE_CURRENCY,
) -> DataFrame:
    """One row: metadata, kpis, summary and the seven chart payloads of the dashboard."""
    spark = facts.sparkSession
    generated = generated_at if generated_at is not None else F.current_timestamp()
    cont = instruments.where(F.col("kind") == "continuous").select("ticker", F.col("underlying").alias("_u"))

    summary = report_summary(facts, inflation, pressure, fx, momentum, instruments, currency)
    summary_row = summary.select(
        F.struct(
            "top_pressure", "top_relief", "commodity_regime", "fx_context", "momentum",
            _dates_text("coverage", ["commodities_as_of", "inflation_as_of", "fx_as_of", "fx_points"]).alias("coverage"),
        ).alias("summary")
    )
    coverage = insights.source_coverage(facts, inflation, fx, currency)
    metadata = coverage.select(
        F.struct(
            format_period(generated, "instant").alias("last_updated"),
            F.struct(
                F.date_format("commodities_as_of", "yyyy-MM-dd").alias("commodities_as_of"),
                F.date_format("inflation_as_of", "yyyy-MM-dd").alias("inflation_as_of"),
                F.date_format("fx_as_of", "yyyy-MM-dd").alias("fx_as_of"),
                "fx_points",
            ).alias("sources"),
        ).alias("metadata")
    )
    kpis = one_row(insights.headline_kpis(fx, facts, instruments, currency), "kpis")

    # charts.commodities: monthly continuous price series per underlying
    monthly = monthly_last_valid(continuous_series(facts, instruments), "price_usd", ["ticker", "underlying"])
    series = insights.series_arrays(monthly, ["underlying"], ["price_usd"], ["prices"])
    commodities = _keyed_map(series, "underlying", ["dates", "prices"]).withColumnRenamed("_m", "commodities")

    # charts.fx: base-currency monthly rates
    fx_rows = fx.where(F.col("currency") == currency)
    fx_arrays = insights.series_arrays(fx_rows, ["currency"], ["fx_rate"], ["values"])
    fx_chart = one_row(fx_arrays.select("dates", "values"), "fx")

    # charts.yoy_commodity / yoy_inflation: latest YoY, ascending
    comm_yoy = continuous_series(insights.latest_commodity_yoy(facts), instruments)
    yoy_commodity = _sorted_pairs(comm_yoy, "underlying", "yoy_change_pct", "yoy_commodity")
    infl_latest = insights.latest_inflation_yoy(inflation).groupBy("category").agg(
        F.avg("yoy_inflation_pct").alias("yoy")
    )
    yoy_inflation = _sorted_pairs(infl_latest, "category", "yoy", "yoy_inflation")

    # charts.inflation_timeseries: mean CPI YoY across a category's series, per month
    cat_month = insights.yoy_trend_series(inflation).groupBy("category", "date").agg(
        F.avg("yoy_inflation_pct").alias("yoy")
    )
    cat_series = insights.series_arrays(cat_month, ["category"], ["yoy"], ["values"])
    inflation_ts = _keyed_map(cat_series, "category", ["dates", "values"]).withColumnRenamed("_m", "inflation_timeseries")

    # charts.squeeze_matrix: z[y][x], axes sorted
    grid = insights.squeeze_matrix_mean(pressure)
    rows = grid.groupBy("inflation_category").agg(
        F.array_sort(F.collect_list(F.struct("commodity", "mean_score"))).alias("_r")
    )
    matrix = rows.agg(F.array_sort(F.collect_list(F.struct("inflation_category", "_r"))).alias("_rows")).select(
        F.struct(
            F.coalesce(
                F.transform(F.try_element_at(F.col("_rows"), F.lit(1)).getField("_r"), lambda x: x["commodity"]),
                F.array().cast("array<string>"),
            ).alias("x_labels"),
            F.coalesce(F.transform("_rows", lambda r: r["inflation_category"]), F.array().cast("array<string>")).alias("y_labels"),
            F.coalesce(
                F.transform("_rows", lambda r: F.transform(r["_r"], lambda x: x["mean_score"])),
                F.array().cast("array<array<double>>"),
            ).alias("z_values"),
        ).alias("squeeze_matrix")
    )

    # charts.momentum: panel of the continuous series, keyed by underlying
    if momentum is not None:
        panel = insights.momentum_panel(momentum).join(cont, "ticker", "inner").withColumnRenamed("_u", "underlying")
        momentum_chart = _keyed_map(
            panel, "underlying", ["dates", "prices", "wow_pct", "change_4w", "change_12w"]
        ).withColumnRenamed("_m", "momentum")
    else:
        momentum_chart = spark.range(1).select(
            F.create_map().cast("map<string,struct<dates:array<string>,prices:array<double>,wow_pct:array<double>,change_4w:double,change_12w:double>>").alias("momentum")
        )

    charts = side_by_side([commodities, fx_chart, yoy_commodity, yoy_inflation, inflation_ts, matrix, momentum_chart]).select(
        F.struct(
            "commodities", "fx", "yoy_commodity", "yoy_inflation", "inflation_timeseries", "squeeze_matrix", "momentum"
        ).alias("charts")
    )
    return side_by_side([metadata, kpis, summary_row, charts]).select("metadata", "kpis", "summary", "charts")


def report_json(payload: DataFrame) -> DataFrame:
    """The payload as one strict JSON text (column `report_json`), nulls written as JSON null."""
    body = F.struct(*[F.col(c) for c in payload.columns])
    return payload.select(F.to_json(body, {"ignoreNullFields": "false"}).alias("report_json"))


REQUIRED_REPORT_KEYS: dict[str, tuple[str, ...]] = {
    "$": ("metadata", "kpis", "summary", "charts"),
    "$.metadata": ("last_updated", "sources"),
    "$.kpis": ("fx_eur_usd", "cocoa_usd_t", "coffee_usd_lb", "wheat_usd_bu"),
    "$.summary": ("top_pressure", "top_relief", "commodity_regime", "fx_context", "momentum", "coverage"),
    "$.charts": (
        "commodities", "fx", "yoy_commodity", "yoy_inflation", "inflation_timeseries", "squeeze_matrix", "momentum",
    ),
}
