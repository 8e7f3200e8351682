"""Ingest of the landed feeds: price bars, euro reference rates, SDMX CPI releases, catalogue dump.

Each feed has a `clean_*` operator, which returns one current row per key, and a `*_rejects`
operator, which lists every raw row (or observation) the clean operator drops with the first reason
that applies. Both share the same parsing columns, so the two can never disagree on a row.

Scale notes. Parsing is a narrow projection of the scan. "Latest version wins" is one aggregation
per key whose partial (map-side) step already collapses repeated rows and re-sends, so a key with
many copies never sends them all through the shuffle. Lookups (instruments, CPI catalogue) are
joined after that aggregation, on the reduced rows; Spark broadcasts them only when their measured
size is under the broadcast threshold and otherwise uses a shuffle join. The reject lists keep every
raw row, so they never join raw rows with a catalogue: the orphan keys are found on the distinct
keys and the catalogue and written, so that Spark knows their size and broadcasts them if they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squeezelab.defaults import MISSING_ORIGIN
from squeezelab.functions import (
    first_token,
    monday_of,
    nan_to_null,
    parse_month_period,
    parse_number,
    parse_strict_date,
)
from squeezelab.schemas import PRODUCT_DOC
from squeezelab.sources.sinks import stage

# ------------------------------------------------------------------ price bars


def bar_fields(bars: DataFrame) -> DataFrame:
    """Raw bars with the parsed bar day and a NaN-free close.

    bar_date is the calendar day written in the first 10 characters of bar_time: the local
    wall-clock day of the exchange, which the UTC offset never shifts.
    """
    return bars.select(
        "ticker",
        "bar_time",
        "received_at",
        parse_strict_date(F.substring("bar_time", 1, 10)).alias("bar_date"),
        nan_to_null("close").alias("close"),
    )


def _known_tickers(instruments: DataFrame) -> DataFrame:
    return instruments.select("ticker", "underlying", "kind", "price_divisor")


def clean_price_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One price per (ticker, bar_date) in USD units; the latest-received valid bar wins.

    Drops bars with an unknown ticker, an invalid bar day or a null/NaN close. Among the rest of one
    (ticker, bar_date) the bar with the latest received_at wins, ties to the largest close, so
    exact repeats act as one. price_usd = close / price_divisor (zero prices are kept).
    Columns: ticker, underlying, kind, bar_date, price_usd.
    """
    valid = bar_fields(bars).where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
    latest = valid.groupBy("ticker", "bar_date").agg(
        F.max(F.struct("received_at", "close")).getField("close").alias("close")
    )
    return latest.join(_known_tickers(instruments), "ticker", "inner").select(
        "ticker",
        "underlying",
        "kind",
        "bar_date",
        F.try_divide(F.col("close"), F.col("price_divisor").cast("double")).alias("price_usd"),
    )


def clean_weekly_close(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One closing price per (ticker, week) straight from the raw bars, labelled by the week's Monday.

    Equal to `timeseries.weekly_close(clean_price_bars(bars, instruments))`: the week's close is its
    latest valid bar day, in that day's latest-received version (ties to the largest close). It is
    one aggregation over (ticker, week) of the struct (bar_date, received_at, close), so the partial
    step of every task already reduces daily bars and their re-sends to one row per week before
    the shuffle, and the instrument lookup joins weekly rows only.
    Columns: ticker, underlying, kind, date, price_usd.
    """
    valid = bar_fields(bars).where(F.col("bar_date").isNotNull() & F.col("close").isNotNull())
    weeks = valid.groupBy("ticker", monday_of("bar_date").alias("date")).agg(
        F.max(F.struct("bar_date", "received_at", "close")).getField("close").alias("close")
    )
    return weeks.join(_known_tickers(instruments), "ticker", "inner").select(
        "ticker",
        "underlying",
        "kind",
        "date",
        F.try_divide(F.col("close"), F.col("price_divisor").cast("double")).alias("price_usd"),
    )


def unknown_keys(rows: DataFrame, catalogue: DataFrame, key: str) -> DataFrame:
    """The `key` values of `rows` that `catalogue` lacks, flagged `_unknown`, ready to join back.

    Found on reduced sides: the distinct keys of the rows (a partial aggregation on every task)
    anti-joined with the catalogue's keys. They are written first, so that Spark knows
    their size: a small set is broadcast and the raw rows it flags are never shuffled.
    """
    seen = rows.select(key).distinct()
    missing = seen.join(catalogue.select(key), key, "left_anti").withColumn("_unknown", F.lit(True))
    return stage(missing)


def price_bar_rejects(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw bar the clean ingest drops, as often as it occurs, with the first failing reason.

    reason: 'unknown_ticker' (not in instruments), 'bad_time' (bar day not a valid yyyy-MM-dd),
    'null_price' (close null or NaN). Superseded versions are not rejects.
    Columns: ticker, bar_time, close (null when it was NaN), received_at, reason.
    """
    unknown = unknown_keys(bars, instruments, "ticker")
    reason = (
        F.when(F.col("_unknown").isNotNull() | F.col("ticker").isNull(), "unknown_ticker")
        .when(F.col("bar_date").isNull(), "bad_time")
        .when(F.col("close").isNull(), "null_price")
    )
    return (
        bar_fields(bars)
        .join(unknown, "ticker", "left")
        .select("ticker", "bar_time", "close", "received_at", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def fail_if(malformed: Column, value: Column, message: str, text: Column) -> Column:
    """`value`, or an error that stops the job where `malformed` holds."""
    return F.when(malformed, F.raise_error(F.concat(F.lit(f"{message}: "), F.coalesce(text, F.lit("null"))))).otherwise(value)


# ------------------------------------------------------------------ FX reference rates


def fx_fields(fx: DataFrame) -> DataFrame:
    """Landed FX rows with the strict date and the numeric rate (null when not a number or NaN).

    TIME_PERIOD and OBS_VALUE are picked by name (case-insensitively), never by position.
    """
    return fx.select(
        F.col("currency"),
        F.col("TIME_PERIOD").alias("time_period"),
        F.col("OBS_VALUE").alias("obs_value"),
        parse_strict_date("TIME_PERIOD").alias("date"),
        nan_to_null(parse_number("OBS_VALUE")).alias("rate"),
    )


def clean_fx_rates(fx: DataFrame, strict: bool = False) -> DataFrame:
    """One rate per (currency, date): drops impossible dates and null/non-numeric/NaN values.

    Exact repeats collapse; when different valid rates remain for a day, the smallest is kept. If `strict`, an
    impossible date stops the job. Columns: currency, date, rate.
    """
    fields = fx_fields(fx)
    if strict:
        date = fail_if(F.col("date").isNull(), F.col("date"), "malformed TIME_PERIOD", F.col("time_period"))
        fields = fields.withColumn("date", date)
    valid = fields.where(F.col("date").isNotNull() & F.col("rate").isNotNull())
    return valid.groupBy("currency", "date").agg(F.min("rate").alias("rate"))


def fx_rejects(fx: DataFrame) -> DataFrame:
    """Every landed FX row the clean ingest drops: 'bad_date' first, else 'bad_value'.

    Columns: currency, time_period, obs_value, reason.
    """
    reason = F.when(F.col("date").isNull(), "bad_date").when(F.col("rate").isNull(), "bad_value")
    return (
        fx_fields(fx)
        .select("currency", "time_period", "obs_value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ------------------------------------------------------------------ SDMX CPI releases


def cpi_observation_fields(releases: DataFrame) -> DataFrame:
    """One row per observation element of each release, with its parsed month and value.

    value is the number with NaN as null; value_ok says the text was a number or 'NaN'.
    """
    obs = releases.select("idbank", "released_at", F.explode("obs").alias("o"))
    number = parse_number(F.col("o.obs_value"))
    return obs.select(
        "idbank",
        "released_at",
        F.col("o.time_period").alias("time_period"),
        F.col("o.obs_value").alias("obs_value"),
        parse_month_period(F.col("o.time_period")).alias("date"),
        number.isNotNull().alias("value_ok"),
        nan_to_null(number).alias("value"),
    )


def malformed_cpi(releases: DataFrame, series: DataFrame) -> DataFrame:
    """Observations of listed series that give a period and a value, with `bad_period` and `bad_value`."""
    given = F.col("time_period").isNotNull() & (F.col("time_period") != "") & F.col("obs_value").isNotNull() & (F.col("obs_value") != "")
    fields = cpi_observation_fields(releases.join(series.select("idbank"), "idbank", "left_semi"))
    return fields.select("*", (given & F.col("date").isNull()).alias("bad_period"), (given & ~F.col("value_ok")).alias("bad_value"))


def clean_cpi_observations(releases: DataFrame, series: DataFrame, strict: bool = False) -> DataFrame:
    """One current index value per listed series and month.

    Keeps observations of idbanks listed in the series catalogue (text compare), with a parseable
    month and a numeric (or 'NaN', kept as null) value. Per (idbank, date) the observation of the
    latest release wins; repeated releases act as one; equal release times take the largest value. If `strict`, a period
    or value of a listed series that is given but malformed stops the job. Columns: idbank, category, date, cpi_index.
    """
    fields = cpi_observation_fields(releases)
    if strict:
        text = F.concat_ws(" ", "idbank", "time_period", "obs_value")
        bad = F.col("bad_period") | F.col("bad_value")
        fields = malformed_cpi(releases, series).withColumn("date", fail_if(bad, F.col("date"), "malformed observation", text))
    valid = fields.where(F.col("date").isNotNull() & F.col("value_ok"))
    current = valid.groupBy("idbank", "date").agg(
        F.max(F.struct("released_at", "value")).getField("value").alias("cpi_index")
    )
    listed = series.select("idbank", "category")
    return current.join(listed, "idbank", "inner").select("idbank", "category", "date", "cpi_index")


def cpi_rejects(releases: DataFrame, series: DataFrame) -> DataFrame:
    """Every observation element the CPI ingest drops, as often as it occurs, with its reason.

    reason: 'unlisted_series', else 'bad_period', else 'bad_value'. Superseded observations are
    not rejects. Columns: idbank, released_at, time_period, obs_value, reason.
    """
    unlisted = unknown_keys(releases, series, "idbank")
    reason = (
        F.when(F.col("_unknown").isNotNull() | F.col("idbank").isNull(), "unlisted_series")
        .when(F.col("date").isNull(), "bad_period")
        .when(~F.col("value_ok"), "bad_value")
    )
    return (
        cpi_observation_fields(releases)
        .join(unlisted, "idbank", "left")
        .select("idbank", "released_at", "time_period", "obs_value", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# ------------------------------------------------------------------ product catalogue


def latest_product_versions(docs: DataFrame) -> DataFrame:
    """The kept version of each barcode: latest last_modified, ties to the largest doc text."""
    latest = docs.groupBy("code").agg(
        F.max(F.struct("last_modified", "doc", "popularity_key", "countries_tags")).alias("v")
    )
    return latest.select(
        "code",
        F.col("v.last_modified").alias("last_modified"),
        F.col("v.doc").alias("doc"),
        F.col("v.popularity_key").alias("popularity_key"),
        F.col("v.countries_tags").alias("countries_tags"),
    )


def parse_product_doc(versions: DataFrame, keep: tuple[str, ...] = (), complete: bool = True) -> DataFrame:
    """Cleaned product columns from the JSON document of each kept version.

    The document is parsed as map<string,string>, so an absent key and a JSON null stay apart:
    origin_country is 'Unknown' only when `origins` is absent. brand and category are the first
    comma-separated item, trimmed; nutriscore is upper-cased. Rows without product_name or brand
    are dropped if only `complete` ones are wanted; empty strings survive.
    """
    m = F.from_json("doc", PRODUCT_DOC)

    def field(key: str):
        return F.try_element_at(F.col("_m"), F.lit(key))

    parsed = versions.withColumn("_m", m)
    cleaned = parsed.select(
        "code",
        field("_id").alias("product_id"),
        field("product_name").alias("product_name"),
        first_token(field("brands")).alias("brand"),
        first_token(field("categories")).alias("category"),
        F.upper(field("nutriscore_grade")).alias("nutriscore"),
        F.when(F.map_contains_key(F.col("_m"), "origins"), field("origins"))
        .when(F.col("_m").isNotNull(), F.lit(MISSING_ORIGIN))
        .alias("origin_country"),
        "popularity_key",
        *keep,
    )
    return cleaned.where(F.col("product_name").isNotNull() & F.col("brand").isNotNull()) if complete else cleaned


def clean_products(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One cleaned product row per barcode from the catalogue dump (latest version wins).

    Columns: code, product_id, product_name, brand, category, nutriscore, origin_country,
    popularity_key, plus any version columns named in `keep` (e.g. countries_tags).
    """
    return parse_product_doc(latest_product_versions(docs), keep)
