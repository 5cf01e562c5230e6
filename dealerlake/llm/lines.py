"""Lines repeated across sites: menus, notices and other boilerplate.

A line that stands on many different sites isn't part of any document's own
text. Short lines also recur by chance, so they must stand on more sites. A
passage is too long to recur by chance, so two documents are enough, also of
one site. The
sites of each line are counted with HyperLogLog sketches, which
merge from task to task at a fixed size however often a line occurs. A
sketch is inexact, so lines whose estimate is near the threshold get an exact
count of distinct sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import read_source
from dealerlake.session import checkpoint_root

MIN_SITES = 2
MIN_WORDS = 4        # lines with fewer are short
SHORT_SITES = 20     # sites of a short line, which also recurs by chance
PASSAGE_WORDS = 51   # lines with as many are passages
MIN_DOCS = 2         # documents of a passage, whatever their sites
SKETCH_BITS = 10     # log2 of a sketch's registers; its error is about 1.04 / sqrt(2 ** bits)
ERROR_WIDTHS = 4.0   # standard errors around the threshold that are counted exactly


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _key(line: Column) -> Column:
    """A line's identity: its text without white space at the ends, such as that of Windows line ends."""
    return F.xxhash64(F.trim(line, F.lit(" \t\r\f\v\u00a0\ufeff")))


# Letters of scripts that put no space between words; two count as a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def _has_words(line: Column, count: int) -> Column:
    """Whether a line has at least `count` words."""
    return line.rlike(rf"^(?:\s*+(?:\S++\s++){{{count - 1}}}\S|(?:[^{_UNSPACED}]*+[{_UNSPACED}]){{{2 * count}}})")


def line_places(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS,
                short_sites: int = SHORT_SITES) -> DataFrame:
    """(line, site, doc, need) of every line that isn't blank.

    `need` is the number of sites that make it spread. For a passage, each
    document counts as a site.
    """
    rows = docs.select(F.col("doc_id").alias("doc"), F.xxhash64("source").alias("source"),
                       F.explode(_lines(F.col("text"))).alias("one"))
    passage = _has_words(F.col("one"), PASSAGE_WORDS)
    rows = rows.withColumn("site", F.when(passage, F.xxhash64("doc")).otherwise(F.col("source")))
    need = F.when(passage, MIN_DOCS).when(_has_words(F.col("one"), min_words), min_sites).otherwise(
        max(min_sites, short_sites))
    return rows.where(F.col("one").rlike(r"\S")).select(_key(F.col("one")).alias("line"), "site", "doc", need.alias("need"))


def spread_lines(places: DataFrame) -> DataFrame:
    """(line, keeper) of the lines on as many distinct sites as they need.

    `line` is a hash of the trimmed text and `keeper` the smallest doc_id
    that has it. A null source counts as a site of its own.
    """
    about = places.groupBy("line").agg(
        F.min("doc").alias("keeper"), F.max("need").alias("need"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    error = F.greatest(F.lit(0.5), ERROR_WIDTHS * 1.04 / 2 ** (SKETCH_BITS / 2) * F.col("need"))
    about = about.where(F.col("sites") >= F.col("need") - error)
    near = about.where(F.col("sites") <= F.col("need") + error)
    exact = (places.join(near.select(F.col("line").alias("near")), F.col("line").eqNullSafe(F.col("near")),
                         "left_semi")
             .groupBy("line", "site").agg(F.min("doc").alias("keeper"), F.max("need").alias("need"))
             .groupBy("line").agg(F.min("keeper").alias("keeper"), F.max("need").alias("need"),
                                  F.count(F.lit(1)).alias("sites"))
             .where(F.col("sites") >= F.col("need")))
    return (about.where(F.col("sites") > F.col("need") + error).select("line", "keeper")
            .unionByName(exact.select("line", "keeper")))


def drop_spread_lines(docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS,
                      short_sites: int = SHORT_SITES) -> DataFrame:
    """`docs` with each spread line or passage left only in the document with the smallest id.

    Adds the column `lines_dropped`. Needs doc_id, text and source; all other
    columns pass through. Rows
    without a doc_id, and null texts, stay as they are. Rows that repeat a
    doc_id are treated alike.
    """
    checkpoint_root(docs.sparkSession)
    spread = spread_lines(line_places(docs, min_sites, min_words, short_sites)).checkpoint()
    places = line_places(docs, min_sites, min_words, short_sites)
    drops = (places.join(spread, places["line"].eqNullSafe(spread["line"])
                         & (places["doc"] != spread["keeper"]))
             .groupBy(places["doc"].alias("doc")).agg(F.collect_set(places["line"]).alias("drop")))
    kept = F.filter(_lines(docs["text"]), lambda line: ~F.array_contains(drops["drop"], _key(line)))
    joined = docs.join(drops, docs["doc_id"] == drops["doc"], "left")
    changed = drops["drop"].isNotNull()
    text = F.when(changed, F.array_join(kept, "\n")).otherwise(docs["text"])
    return joined.select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "lines_dropped"],
        F.when(changed, F.size(_lines(docs["text"])) - F.size(kept)).otherwise(0).alias("lines_dropped"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without cross-site boilerplate, and how many lines it lost."""
    cleaned = drop_spread_lines(read_source(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return cleaned.select("doc_id", "text", "lines_dropped")
