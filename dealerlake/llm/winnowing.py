"""Benchmark passages in training documents, found by winnowing.

Both sides hash every run of K words and keep, from each window of W
neighbouring hashes, the smallest. Equal passages keep equal hashes, so two
texts that share K + W - 1 words or more always share a kept hash. A join drops
the hashes that no benchmark item keeps. Each one left is extended to the windows
of K + W - 1 words around it, and a second join keeps those that are in an item as
well. A document's places are never paired with an item's, so a phrase that is
common on both sides costs no more than its places.

Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import let, read_source
from dealerlake.session import checkpoint_root

WINDOW_WORDS = 13    # the shortest passage that counts
RUN_WORDS = 5        # words in a hash
SHARE = 20           # contaminated from 1 / SHARE of the words on
_PLACE_BITS = 28     # low bits of a run's rank that hold its place in the text
_PLACES = (1 << _PLACE_BITS) - 1
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all other characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), _BETWEEN), "")


def kept_runs(words: Column, run_words: int, length: int) -> Column:
    """The least run of `run_words` words of each window of `length` words, once a place.

    Each comes as its hash, the start of the first window that holds it, and a hash
    of each such window. Among equal runs of a window the last is kept.
    """
    reach = length - run_words  # from a window's first run to its last
    # Runs that together cover a window.
    cover = sorted({*range(0, reach, run_words), reach})

    def kept(runs: Column) -> Column:
        def places(ranks: Column) -> Column:
            least = F.transform(F.sequence(F.lit(1), F.size(ranks) - reach),
                                lambda i: F.array_min(F.slice(ranks, i, reach + 1)))
            return F.transform(F.array_distinct(least), lambda r: (
                F.lit(_PLACES) - r.bitwiseAND(F.lit(_PLACES))).cast("int"))

        # A rank holds the high bits of the hash, then the place, counting down.
        ranks = F.transform(runs, lambda h, i: h.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(F.lit(_PLACES).cast("long") - i))

        def marked(place: Column) -> Column:
            first = F.greatest(place - reach, F.lit(0))
            return F.struct(F.get(runs, place).alias("hash"), first.alias("first"), F.transform(
                F.sequence(first, F.least(place, F.size(runs) - 1 - reach)),
                lambda i: F.xxhash64(F.lit(length), *[F.get(runs, i + c) for c in cover])).alias("windows"))

        return F.transform(let(ranks, places), marked)

    def runs(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= length, let(F.transform(
            F.sequence(F.lit(0), F.size(hashes) - run_words),
            lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(run_words)])), kept))

    return let(F.transform(words, lambda w: F.xxhash64(w)), runs)


def _kept(rows: DataFrame, run_words: int, length: int) -> DataFrame:
    """The kept runs of `rows`, whose text is replaced by hash, first and windows.

    Words that differ only in the case of A-Z hash alike. Upper case is used
    as it doesn't depend on a letter's neighbours; some lower case does.
    """
    kept = rows.withColumn("kept", F.explode(kept_runs(split_words(F.upper("text")), run_words, length)))
    return kept.select(*[c for c in rows.columns if c != "text"], "kept.*")


def shared_windows(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """Windows of `docs` (doc_id, copy, text) that are in an item, and the items' windows.

    The first has (doc_id, copy, start, length, window), the second (item, window),
    where `window` is a hash of its words. An item with fewer than `window_words`
    words is one window.
    """
    items = items.select(F.col("item_id").cast("string").alias("item"), "text")
    sizes = items.withColumn("length", F.least(F.size(split_words(F.col("text"))), F.lit(window_words))).where("length > 0")
    lengths = [r[0] for r in sizes.select("length").distinct().orderBy("length").collect()]  # at most `window_words`
    found = docs.select("doc_id", "copy", F.lit(0).alias("start"), F.lit(0).alias("length"),
                        F.lit(0).cast("long").alias("window")).where(F.lit(False))
    known = items.select("item", F.lit(0).cast("long").alias("window")).where(F.lit(False))
    for length in lengths:
        run_words = min(RUN_WORDS, length) if length == window_words else length
        theirs = _kept(sizes.where(F.col("length") == length).drop("length"), run_words, length)
        windows = theirs.select("item", F.explode("windows").alias("window")).distinct()
        ours = _kept(docs, run_words, length).join(theirs.select("hash").distinct(), "hash", "left_semi")
        ours = ours.select("doc_id", "copy", "first", F.posexplode("windows").alias("nth", "window"))
        found = found.unionByName(ours.join(windows.select("window").distinct(), "window", "left_semi").select(
            "doc_id", "copy", (F.col("first") + F.col("nth")).alias("start"), F.lit(length).alias("length"), "window"))
        known = known.unionByName(windows)
    return found, known


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS,
                  share: int = SHARE) -> DataFrame:
    """How much of every row of `docs` stands in benchmark items.

    A passage is `window_words` consecutive words of an item, or a shorter
    item whole. Returns (doc_id, n_words, n_hit, items, contaminated): the
    document's words, those inside a shared passage, the sorted ids of the
    items with shared passages (as strings), and whether a `share`-th of the
    words or more is hit. Null texts have no words, and items without words
    never occur. Rows may repeat a doc_id; each is judged by its own text.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.col("text").cast("string").alias("text"))
    found, known = shared_windows(docs, items, window_words)
    hits = found.groupBy("doc_id", "copy").agg(
        F.collect_set(F.struct("start", "length")).alias("passages"), F.collect_set("window").alias("windows")).checkpoint()
    named = (hits.select("doc_id", "copy", F.explode("windows").alias("window")).join(known, "window")
             .groupBy("doc_id", "copy").agg(F.array_sort(F.collect_set("item")).alias("items")))

    def of(other: str) -> Column:
        return F.col("d.doc_id").eqNullSafe(F.col(f"{other}.doc_id")) & (F.col("d.copy") == F.col(f"{other}.copy"))

    hits = hits.alias("d").join(named.alias("n"), of("n"), "left").select("d.doc_id", "d.copy", F.size(F.array_distinct(
        F.flatten(F.transform("passages", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))))).alias("n_hit"),
        "items")
    counted = docs.alias("d").join(hits.alias("h"), of("h"), "left").select(
        "d.doc_id", F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return counted.withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without contaminated documents. Rows without a doc_id stay."""
    found = contamination(docs, items).where("contaminated").select(
        F.col("doc_id").alias("_hit")).distinct()
    return docs.join(found, docs["doc_id"] == found["_hit"], "left_anti")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark overlap of every document."""
    found = contamination(read_source(spark, tables_dir, "documents"),
                          read_source(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
