"""Document fingerprints from closed syncmers, matched by place.

A syncmer is a run of words whose smallest inner run, by hash, lies at its
start or end. Whether a run is one depends on its own words only, so the same
passage gives the same anchors in any document and at any place, and an edit
disturbs only the anchors it touches. A fingerprint links each anchor of a text to
the one before it, with the distance between them. Two texts share a link where both
have the same two anchors equally far apart, so a shared passage counts as such, and
anchors that are merely common don't. All links are kept: however long the texts, a
passage with two anchors in it is found.

Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.llm.texts import let, read_source

RUN_WORDS = 8      # words in a syncmer
INNER_WORDS = 2    # words in the inner runs that decide
ANCHORS = "array<struct<place: int, hash: bigint>>"


def _run(hashes: Column, at: Column, length: int) -> Column:
    """A hash of `length` neighbouring hashes; those beyond the end are left out."""
    return F.xxhash64(*[F.get(hashes, at + j) for j in range(length)])


def anchors(text: Column, run_words: int = RUN_WORDS, inner_words: int = INNER_WORDS) -> Column:
    """The closed syncmers of a text, in text order: the place of the first word, from 0, and a hash.

    Words are separated by white space. A text with fewer words than a
    syncmer is one itself; a text without words has none.
    """
    words = F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\s]+"), "")
    span = run_words - inner_words  # from a syncmer's first inner run to its last

    def anchor(hashes: Column, place: Column) -> Column:
        return F.struct(place.alias("place"), _run(hashes, place, run_words).alias("hash"))

    def found(hashes: Column) -> Column:
        inner_runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - inner_words),
                                 lambda i: _run(hashes, i, inner_words))

        def chosen(inner: Column) -> Column:
            places = F.filter(F.sequence(F.lit(0), F.size(hashes) - run_words), lambda i: let(
                F.array_min(F.slice(inner, i + 1, span + 1)),
                lambda least: (F.get(inner, i) == least) | (F.get(inner, i + span) == least)))
            return F.transform(places, lambda i: anchor(hashes, i))

        return (F.when(F.size(hashes) >= run_words, let(inner_runs, chosen))
                .when(F.size(hashes) > 0, F.array(anchor(hashes, F.lit(0))))
                .otherwise(F.array().cast(ANCHORS)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), found)


def fingerprint(text: Column) -> Column:
    """A hash per pair of neighbouring anchors and their distance, in text order; a lone anchor's own hash."""
    def links(found: Column) -> Column:
        pairs = F.zip_with(found, F.slice(found, 2, F.size(found)), lambda a, b: F.when(
            b.isNotNull(), F.xxhash64(a["hash"], b["hash"], b["place"] - a["place"])))
        return F.when(F.size(found) < 2, F.transform(found, lambda a: a["hash"])).otherwise(
            F.slice(pairs, 1, F.size(found) - 1))

    return let(anchors(text), links)


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1: the share of links that two fingerprints have in common (Jaccard similarity).

    Two texts without words are alike.
    """
    return let(F.size(F.array_union(a, b)), lambda n: F.when(n == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / n))


def as_text(fingerprint: Column) -> Column:
    """8 hexadecimal digits a link, joined."""
    return F.array_join(F.transform(fingerprint, lambda h: F.right(F.lpad(F.lower(F.hex(h)), 16, "0"), F.lit(8))), "")


def with_next(docs: DataFrame, columns: list[str], **derived: Column) -> DataFrame:
    """Add next_<column>: the values of the next row in descending doc_id.

    Derived columns, made from the others, are added in the same way. They are
    worked out once a row, after it has moved.

    The last row's next is the first. Rows are cut into ranges of doc_id that
    each hold a like share, and each range also gets the row that follows it,
    so all ranges run side by side and every row moves once. Rows without a
    doc_id come last; rows that repeat one are ordered by `columns`.
    """
    session = docs.sparkSession
    parts = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    edges = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<bigint>")
    ranged = docs.select("doc_id", *columns, F.when(
        F.col("doc_id").isNull(), -1).otherwise(
        F.size(F.filter(edges, lambda e: e <= F.col("doc_id")))).alias("_range"))
    order = [F.desc_nulls_last("doc_id"), *[F.desc_nulls_last(c) for c in columns]]
    # One row a range, at most 4 a shuffle partition.
    tops = ranged.groupBy("_range").agg(F.max("doc_id").alias("_top"))
    down = Window.orderBy(F.desc("_range"))
    follows = tops.select(
        F.col("_range").alias("_for"),
        F.coalesce(F.lead("_range").over(down), F.max("_range").over(Window.partitionBy())).alias("_from"),
        F.lead("_top").over(down).alias("_lead"), F.max("_top").over(Window.partitionBy()).alias("_first"),
        F.lead("_range").over(down).isNull().alias("_last"))
    follows = follows.select("_for", "_from", F.when(F.col("_last"), F.col("_first")).otherwise(
        F.col("_lead")).alias("_top"))
    heads = ranged.join(F.broadcast(follows), (F.col("_range") == F.col("_from"))
                        & F.col("doc_id").eqNullSafe(F.col("_top")))
    heads = heads.select("doc_id", *columns, F.col("_for").alias("_range"), F.lit(1).alias("_copy"))
    placed = ranged.withColumn("_copy", F.lit(0)).unionByName(heads)
    if derived:
        placed = placed.repartition("_range").withColumns(derived)
    following = Window.partitionBy("_range").orderBy("_copy", *order)
    return (placed.select("doc_id", *columns, *derived, "_copy",
                          *[F.lead(c).over(following).alias(f"next_{c}") for c in (*columns, *derived)])
            .where(F.col("_copy") == 0).drop("_copy"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by the start of the next
    document, which shows how a fingerprint bears a large edit.
    """
    docs = read_source(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = with_next(docs, ["text"], print=fingerprint(F.col("text"))).withColumn("edited", F.concat(
        F.expr("left(text, char_length(text) - cast(floor(char_length(text) / 2) as int))"),
        F.substring(F.col("next_text"), F.lit(1), half)))
    # explode keeps the second fingerprint from being worked out again for each use.
    done = edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print",
        F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_print"))
    return done.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
