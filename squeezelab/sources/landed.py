"""Readers of feed responses as they land: SDMX CSV rates, SDMX XML CPI series, catalogue JSON pages.

Each reader returns a frame shaped like the matching raw table (fx_rates, cpi_releases,
product_docs), so the same clean operators run on either. Parsing happens on the executors; no
reader makes network calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squeezelab.schemas import CPI_RELEASES, FX_RATES, PRODUCT_DOCS
from squeezelab.sources.sinks import stage

# Raw fx_rates column → SDMX CSV header that carries it.
FX_CSV_COLUMNS = {
    "series_key": "KEY",
    "currency": "CURRENCY",
    "currency_denom": "CURRENCY_DENOM",
    "time_period": "TIME_PERIOD",
    "obs_value": "OBS_VALUE",
    "obs_status": "OBS_STATUS",
    "title": "TITLE",
}


def read_fx_csv(spark: SparkSession, path: str) -> DataFrame:
    """SDMX CSV rate files, each with its own header line, as rows of the raw fx_rates table.

    Every file's columns are found by its own header, in any order and letter case; headers that the
    library does not know are ignored, and columns that a file lacks come out null. A quoted empty text
    stays empty and a missing one is null. A file without TIME_PERIOD and OBS_VALUE in a header fails the read.
    The widest header, found first, says how many cells a line can have.
    """
    text = F.upper("value")
    headers = spark.read.text(path).where(text.contains("TIME_PERIOD") & text.contains("OBS_VALUE"))
    width = headers.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    names = [f"c{i}" for i in range(width)]
    lines = (
        spark.read.schema(", ".join(f"{c} string" for c in names))
        .option("maxColumns", max(width, 20480))
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "\0")
        .csv(path)
        .select(F.col("_metadata.file_path").alias("file"), F.array(*names).alias("cells"))
    )
    names = F.transform("cells", lambda c: F.upper(F.trim(c)))
    is_header = F.forall(F.array(F.lit("TIME_PERIOD"), F.lit("OBS_VALUE")), lambda h: F.exists(names, lambda n: n.eqNullSafe(h)))
    headers = stage(lines.where(is_header).groupBy("file").agg(F.min(names).alias("header")))
    header = F.coalesce("header", F.raise_error(F.concat(F.lit("no header line in "), "file")).cast("array<string>"))
    rows = lines.where(~is_header).join(headers, "file", "left").select("cells", header.alias("header"))
    cols = [F.get("cells", F.array_position("header", F.lit(h)).cast("int") - 1).alias(c) for c, h in FX_CSV_COLUMNS.items()]
    return rows.select(*cols).select(*FX_RATES.names)


# Row schema of one <Series> element: its attributes and those of its <Obs> children.
SDMX_SERIES = T.StructType(
    [
        T.StructField("_IDBANK", T.StringType(), True),
        T.StructField("_RELEASED_AT", T.StringType(), True),
        T.StructField(
            "Obs",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("_TIME_PERIOD", T.StringType(), True),
                        T.StructField("_OBS_VALUE", T.StringType(), True),
                        T.StructField("_OBS_STATUS", T.StringType(), True),
                    ]
                )
            ),
            True,
        ),
    ]
)


def read_cpi_sdmx_xml(spark: SparkSession, path: str, released_at: str | None = None) -> DataFrame:
    """SDMX XML CPI messages as rows of the raw cpi_releases table: one row per <Series>.

    Namespaces are ignored and the schema is declared, so ids keep their leading zeros. The release time is the
    series' RELEASED_AT attribute (an ISO 8601 instant), else `released_at`, else the modification time of the landed file.
    """
    df = (
        spark.read.format("xml")
        .option("rowTag", "Series")
        .option("ignoreNamespace", True)
        .option("ignoreSurroundingSpaces", False)
        .schema(SDMX_SERIES)
        .load(path)
    )
    landed = F.lit(released_at).cast("timestamp") if released_at else F.col("_metadata.file_modification_time")
    when = F.coalesce(F.col("_RELEASED_AT").try_cast("timestamp"), landed)
    obs = F.transform(
        F.coalesce(F.col("Obs"), F.array()),
        lambda o: F.struct(
            o["_TIME_PERIOD"].alias("time_period"), o["_OBS_VALUE"].alias("obs_value"), o["_OBS_STATUS"].alias("obs_status")
        ),
    )
    out = df.select(F.col("_IDBANK").alias("idbank"), when.alias("released_at"), obs.alias("obs"))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in CPI_RELEASES.fields])


def read_products_json(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue pages `{"products": [...]}` as rows of the raw product_docs table.

    Each product object is kept as its own JSON text (`doc`), so absent and null keys stay apart
    for the clean operator. code = `code` or `_id`; last_modified from `last_modified` (an ISO 8601 instant), else
    `last_modified_t` (epoch seconds), else the file's modification time; popularity_key and countries_tags when present.
    A page is parsed in one piece, so pages should hold thousands of products at most; files are read side by side.
    """
    pages = spark.read.option("wholetext", True).text(path).select(
        "value", F.col("_metadata.file_modification_time").alias("_landed")
    )
    items = pages.select(
        "_landed", F.explode(F.from_json("value", "struct<products: array<string>>").getField("products")).alias("doc")
    )
    head = F.from_json(
        "doc",
        "struct<code: string, _id: string, last_modified: string, last_modified_t: bigint, popularity_key: bigint, countries_tags: array<string>>",
    )
    out = items.withColumn("_h", head).select(
        F.coalesce(F.col("_h.code"), F.col("_h._id")).alias("code"),
        F.coalesce(
            F.col("_h.last_modified").try_cast("timestamp"), F.timestamp_seconds(F.col("_h.last_modified_t")), F.col("_landed")
        ).alias("last_modified"),
        F.col("_h.popularity_key").alias("popularity_key"),
        F.col("_h.countries_tags").alias("countries_tags"),
        "doc",
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in PRODUCT_DOCS.fields])


def union_landed(*frames: DataFrame) -> DataFrame:
    """Appends frames of the same raw table, keeping duplicates (the ingest collapses them)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
