"""Landed feed formats: raw tables rendered by Spark as SDMX CSV, SDMX XML and catalogue JSON pages,
then parsed back by the readers and compared with the tables they came from."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from squeezelab.operators import ingest
from squeezelab.sources import landed
from squeezelab.sources.tables import read_raw


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fx_csv_round_trip_picks_columns_by_name(spark, small_dir, tmp_path):
    fx = read_raw(spark, small_dir, "fx_rates")
    out = str(tmp_path / "fx_csv")
    # headers in another order than the table, plus one the reader does not use
    fx.select(
        F.col("obs_value").alias("OBS_VALUE"), F.lit("D").alias("FREQ"), F.col("time_period").alias("TIME_PERIOD"),
        F.col("currency").alias("CURRENCY"), F.col("series_key").alias("KEY"), F.col("title").alias("TITLE"),
        F.col("currency_denom").alias("CURRENCY_DENOM"), F.col("obs_status").alias("OBS_STATUS"),
    ).write.option("header", True).csv(out)
    back = landed.read_fx_csv(spark, out)
    _same(back, fx)
    _same(ingest.clean_fx_rates(back), ingest.clean_fx_rates(fx))


def test_fx_csv_files_keep_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('KEY,TIME_PERIOD,OBS_VALUE,CURRENCY,TITLE\nk,2024-01-02,1.1,"","a, ""b""\nc "\n')
    (tmp_path / "b.csv").write_text("obs_value,other,time_period\n1.2,x,2024-01-03\n")
    rows = landed.read_fx_csv(spark, str(tmp_path)).orderBy("time_period").collect()
    assert [(r.time_period, r.obs_value, r.currency, r.title) for r in rows] == [
        ("2024-01-02", "1.1", "", 'a, "b"\nc '),
        ("2024-01-03", "1.2", None, None),
    ]
    (tmp_path / "c.csv").write_text("2024-01-04,1.3\n")
    with pytest.raises(Exception, match="no header line"):
        landed.read_fx_csv(spark, str(tmp_path)).collect()


def test_fx_csv_with_many_columns(spark, tmp_path):
    """The needed columns come last of a hundred, in a file beside one with three."""
    names = [f"EXTRA_{i}" for i in range(97)] + ["TIME_PERIOD", "OBS_VALUE", "CURRENCY"]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + "x," * 97 + "2024-01-02,1.1,USD\n")
    (tmp_path / "narrow.csv").write_text("CURRENCY,TIME_PERIOD,OBS_VALUE\nGBP,2024-01-03,0.9\n")
    rows = landed.read_fx_csv(spark, str(tmp_path)).orderBy("time_period").collect()
    assert [(r.time_period, r.obs_value, r.currency) for r in rows] == [("2024-01-02", "1.1", "USD"), ("2024-01-03", "0.9", "GBP")]


def test_cpi_xml_prefixes_and_release_times(spark, tmp_path):
    (tmp_path / "a.xml").write_text(
        '<d:DataSet xmlns:d="urn:a"><d:Series IDBANK="001" RELEASED_AT="2025-01-02T03:04:05.123456Z">'
        '<d:Obs TIME_PERIOD="2024-01" OBS_VALUE="1.5"/><d:Obs TIME_PERIOD="2024-02" OBS_STATUS="A"/></d:Series></d:DataSet>'
    )
    (tmp_path / "b.xml").write_text('<DataSet><Series IDBANK="002"/><Series IDBANK="003"><Obs TIME_PERIOD="2024-01" OBS_VALUE="2"/></Series></DataSet>')
    rows = landed.read_cpi_sdmx_xml(spark, str(tmp_path), "2025-02-01 00:00:00").orderBy("idbank").collect()
    assert [(r.idbank, str(r.released_at), [tuple(o) for o in r.obs]) for r in rows] == [
        ("001", "2025-01-02 03:04:05.123456", [("2024-01", "1.5", None), ("2024-02", None, "A")]),
        ("002", "2025-02-01 00:00:00", []),
        ("003", "2025-02-01 00:00:00", [("2024-01", "2", None)]),
    ]


def test_cpi_xml_round_trip(spark, small_dir, tmp_path):
    releases = read_raw(spark, small_dir, "cpi_releases").where(F.col("released_at") == F.lit("2020-02-10 06:49:19").cast("timestamp"))
    releases = releases if releases.count() else read_raw(spark, small_dir, "cpi_releases").limit(5)
    out = str(tmp_path / "cpi_xml")
    series = releases.select(
        F.col("idbank").alias("_IDBANK"),
        F.transform(
            "obs",
            lambda o: F.struct(
                o["time_period"].alias("_TIME_PERIOD"), o["obs_value"].alias("_OBS_VALUE"), o["obs_status"].alias("_OBS_STATUS")
            ),
        ).alias("Obs"),
    )
    series.write.format("xml").option("rowTag", "Series").option("rootTag", "Message").save(out)
    back = landed.read_cpi_sdmx_xml(spark, out, released_at="2020-02-10 06:49:19")
    assert back.schema.simpleString() == read_raw(spark, small_dir, "cpi_releases").schema.simpleString()
    def flat(df):
        return df.select("idbank", F.explode("obs").alias("o")).select(
            "idbank", "o.time_period", F.coalesce("o.obs_value", F.lit("")).alias("v"), "o.obs_status"
        )

    _same(flat(back), flat(releases))


def test_product_pages_round_trip_keep_absent_keys(spark, small_dir, tmp_path):
    docs = read_raw(spark, small_dir, "product_docs")
    out = str(tmp_path / "pages")
    pages = docs.groupBy(F.pmod(F.hash("code"), F.lit(3)).alias("page")).agg(
        F.concat(F.lit('{"products": ['), F.array_join(F.collect_list("doc"), ", "), F.lit("]}")).alias("value")
    )
    pages.select("value").write.text(out)
    back = landed.read_products_json(spark, out)
    assert back.count() == docs.count()
    # the reader keeps each object as JSON text, so parsing it gives the same product fields,
    # absent and null keys included (these documents carry no popularity of their own)
    parsed = ingest.parse_product_doc(back.select("code", "doc", "popularity_key"))
    expected = ingest.parse_product_doc(
        docs.select(
            F.get_json_object("doc", "$._id").alias("code"), "doc", F.lit(None).cast("bigint").alias("popularity_key")
        )
    )
    _same(parsed, expected)
