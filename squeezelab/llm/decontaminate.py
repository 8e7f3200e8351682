"""Benchmark items inside documents, also with other numbers, names and units, in DataFrame functions only.

Texts are rewritten as templates: numbers, names and units of measure become typed placeholders.
Windows of template words are hash-joined with those of the benchmark. Where a window matches, the
values behind its placeholders are compared: a re-worded question replaces each value by the same
other value everywhere, while text that merely has the same shape does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Units of measure and currencies that may follow a number.
UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
    "mg g kg t lb lbs oz gram grams kilogram kilograms ton tons tonne tonnes pound pounds ounce ounces "
    "ml l liter liters litre litres gallon gallons cup cups "
    "s sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months year years "
    "percent dollar dollars cent cents euro euros usd eur gbp kmh mph kw kwh w v hz mb gb tb"
).split()

# Marks put before a name or a unit and inside of what counts as one word; all lie in the private-use area, outside of
# written text.
NAME, UNIT, JOINED = "\ue001", "\ue002", "\ue003"
_WORD = rf"\p{{L}}\p{{N}}{JOINED}"


def marked(text: Column) -> Column:
    """The text in lower case with a mark before each name and unit and one space between words.

    A name is a capitalised word that follows another word and not the end of a sentence; several in a row are one. A unit is
    one of `UNITS` right after a number. Points and commas between digits belong to the number. The patterns begin with
    what is rare, which makes them several times as fast as those that look back from every place.
    """
    numbers = F.regexp_replace(text, r"[.,](?=\p{N})(?<=\p{N}.)", JOINED)
    named = F.regexp_replace(numbers, r" (?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )", f" {NAME}")
    whole = F.regexp_replace(named, rf" {NAME}(?<={NAME}\p{{L}}{{2,40}} {NAME})", JOINED)
    with_units = F.regexp_replace(F.lower(whole), rf"([0-9]) ?(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))", f"$1 {UNIT}")
    return F.btrim(F.regexp_replace(with_units, rf"[^{_WORD}{NAME}{UNIT}]+", " "))


def template(marked_text: Column) -> Column:
    """Each number, name and unit of a marked text replaced by its type."""
    names = F.regexp_replace(marked_text, rf"([{NAME}{UNIT}])[{_WORD}]+", "$1")
    return F.regexp_replace(names, rf"\p{{N}}[\p{{N}}{JOINED}]*", "0")


def template_windows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Every run of `width` template words: `key`, `pos`, its hash and the values of its outer slots.

    `first` and `last` are the words as written where the window begins or ends with a placeholder,
    else null. A text with fewer words has no window.
    """
    words = (
        texts.select(key, marked(F.col("text")).alias("marked"))
        .withColumn("words", F.split("marked", " "))
        .withColumn("types", F.split(template(F.col("marked")), " "))
        .where(F.size("types") >= width)
    )

    def value(i: Column) -> Column:
        return F.when(F.get("types", i).isin("0", NAME, UNIT), F.get("words", i))

    windows = F.transform(
        F.sequence(F.lit(0), F.size("types") - width),
        lambda i: F.struct(
            F.xxhash64(F.slice("types", i + 1, width)).alias("hash"),
            i.alias("pos"),
            value(i).alias("first"),
            value(i + (width - 1)).alias("last"),
        ),
    )
    return words.select(key, F.inline(windows))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 5, share: float = 0.8, run: int | None = None) -> DataFrame:
    """Benchmark items that a document contains: one row per `doc_id` and `item_id`, with the `share` found.

    `docs` has `doc_id` and `text`, `benchmark` has `item_id` and `text`; other columns are ignored. An
    item is found when at least `share` of its template windows stand in the document. Windows count
    together when they lie at the same distance from their place in the item. Where a value of the item meets
    two different values of the document there, the windows that begin or end with it do not count.

    With `run`, an item is also found, whatever its share, when at least that many of its words in a row stand
    in the document as they are, numbers and names included. `run` must be at least twice `width`.

    Null and empty texts, and items shorter than `width` words, match nothing. Rows without an id are
    ignored; rows that repeat an id are taken together.
    """
    items = template_windows(benchmark.where("item_id IS NOT NULL"), "item_id", width)
    sizes = items.groupBy("item_id").agg(F.countDistinct("pos").alias("n_windows"))
    items = items.select("hash", "item_id", *(F.col(c).alias(f"item_{c}") for c in ("pos", "first", "last"))).distinct()
    found = template_windows(docs.where("doc_id IS NOT NULL"), "doc_id", width).join(items, "hash")
    slots = F.array(*(F.struct(F.col(f"item_{c}").alias("was"), F.col(c).alias("now")) for c in ("first", "last")))
    sums = [F.collect_set(F.struct(F.col("item_pos").alias("place"), slots.alias("slots"))).alias("windows")]
    verbatim = F.lit(False)
    if run is not None:
        if run < 2 * width:
            raise ValueError("run must be at least twice width")
        # Each word in a long run of windows begins or ends one of them, so equal outer values make all words equal.
        equal = F.col("first").eqNullSafe(F.col("item_first")) & F.col("last").eqNullSafe(F.col("item_last"))
        sums.append(F.collect_set(F.when(equal, F.col("item_pos"))).alias("same"))
        verbatim = F.exists("same", lambda p: F.size(F.array_intersect("same", F.sequence(p, p + (run - width)))) > run - width)
    values = F.filter(F.array_distinct(F.flatten(F.col("windows.slots"))), lambda s: s["was"].isNotNull())
    was = F.transform("values", lambda s: s["was"])
    mixed = F.filter(F.array_distinct(was), lambda v: F.size(F.filter("values", lambda s: s["was"] == v)) > 1)
    clear = F.filter("windows", lambda w: ~F.exists(w["slots"], lambda s: F.coalesce(F.array_contains("mixed", s["was"]), F.lit(False))))
    aligned = (
        found.groupBy("doc_id", "item_id", (F.col("pos") - F.col("item_pos")).alias("shift"))
        .agg(*sums)
        .withColumn("verbatim", verbatim)
        .withColumn("values", values)
        .withColumn("mixed", mixed)
        .withColumn("places", F.transform(clear, lambda w: w["place"]))
    )
    return (
        aligned.groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
            F.max("verbatim").alias("verbatim"),
        )
        .join(sizes, "item_id")
        .select("doc_id", "item_id", (F.col("n_found") / F.col("n_windows")).alias("share"), "verbatim")
        .where((F.col("share") >= share) | F.col("verbatim"))
        .drop("verbatim")
    )
