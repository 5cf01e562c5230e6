"""Removal of word sequences that stand earlier in the corpus already.

A corpus' suffix tree has one leaf per word; suffixes below an inner node share the
words on its path, so the nodes `min_words` deep are the repeated sequences, and
all but the earliest suffix below one start a repeat. The tree is never built as a
whole. Suffixes are split by a prefix into groups that fit into memory, and each
group's subtree is worked out by itself:

- The prefix is a few words picked by their content: the least `prefix_words` by
  hash within the suffix's first `min_words`. Equal sequences pick equal words, and
  neighbouring suffixes mostly pick the same ones, so one piece of text serves all
  of them. A prefix that occurs once leads to a leaf, and is dropped before any
  text moves.
- A prefix with too many suffixes for one group is lengthened to all `min_words`.
  Its suffixes then are equal or apart, so only the earliest of each kind is needed,
  which Spark finds by partial aggregation, however many there are.

Words are what lies between white space (space, tab, line ends), compared exactly as
written, by 64-bit hashes of whole sequences within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake.llm.texts import read_source, slices

MIN_WORDS = 20
PREFIX_WORDS = 5
GROUP_ROWS = 50_000  # pieces of text of up to 2 * MIN_WORDS words in a group: some 10 MB
SEEN_PIECES = 1_000_000  # pieces that a task remembers, to combine equal ones

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MARKS = pa.schema([("_doc", pa.int64()), ("_copy", pa.int64()), ("at", pa.int32()), ("n", pa.int32())])
_MARKS_SQL = "_doc bigint, _copy bigint, at int, n int"


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = np.where(_SPACE, np.uint64(0), _mix(np.arange(1, 257, dtype=np.uint64)))


class _Words:
    """The words of several texts: where their bytes start and end, their hashes, and each text's first word."""

    def __init__(self, texts: list[bytes | None]):
        self.bytes = np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", np.uint8)
        sizes = np.array([len(t or b"") + 1 for t in texts], np.int64)
        space = _SPACE[self.bytes]
        edges = np.flatnonzero(np.diff(space, prepend=True))
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, np.concatenate([[0], np.cumsum(sizes)]))
        if not len(self.start):
            self.hash = np.zeros(0, np.uint64)
            return
        spans = np.diff(self.start, append=len(self.bytes))
        place = np.arange(self.start[0], len(self.bytes)) - np.repeat(self.start, spans)
        powers = np.cumprod(np.full(int(spans.max()), _ODD, np.uint64))
        values = _BYTES[self.bytes[self.start[0]:]] * powers[place]
        self.hash = _mix(np.add.reduceat(values, self.start - self.start[0]))

    def runs(self, length: int, factor: np.uint64 = _ODD) -> np.ndarray:
        """A hash of every `length` neighbouring words, across texts as well."""
        count = max(len(self.hash) - length + 1, 0)
        found = np.zeros(count, np.uint64)
        for i in range(length):
            found = found * factor + self.hash[i:i + count]
        return _mix(found)


def _pieces(words: _Words, min_words: int, prefix_words: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes with the same prefix place: text, first word, suffixes, prefix.

    Only suffixes of at least `min_words` words count.
    """
    count = len(words.hash) - min_words + 1
    if count <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    least = words.runs(prefix_words)
    place = np.arange(len(least))
    reach, wanted = 1, min_words - prefix_words + 1
    while reach < wanted:  # least of `reach` neighbours, the leftmost of equal ones
        step = min(reach, wanted - reach)
        right = least[step:] < least[:-step]
        place = np.where(right, place[step:], place[:-step])
        least = np.where(right, least[step:], least[:-step])
        reach += step
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[:count]
    at = np.flatnonzero(np.arange(count) + min_words <= words.first[text + 1])
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    begins = np.flatnonzero((np.diff(place[at], prepend=-1) != 0) | (np.diff(text[at], prepend=-1) != 0))
    starts = at[begins]
    return (text[starts], starts - words.first[text[starts]], np.diff(begins, append=len(at)),
            least[starts].view(np.int64))


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _prefixes(docs: DataFrame, min_words: int, prefix_words: int) -> DataFrame:
    schema = pa.schema([*_MARKS, ("prefix", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            text, at, n, prefix = _pieces(_Words(_texts(batch)), min_words, prefix_words)
            yield pa.RecordBatch.from_arrays(
                [batch["_doc"].take(pa.array(text)), batch["_copy"].take(pa.array(text)),
                 pa.array(at, pa.int32()), pa.array(n, pa.int32()), pa.array(prefix)], schema=schema)

    return docs.select("_doc", "_copy", "text").mapInArrow(run, _MARKS_SQL + ", prefix bigint")


def _listed(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A column of struct lists as flat arrays, and the row that each struct is from."""
    lists = batch[column]
    flat = lists.flatten()
    counts = np.diff(lists.offsets.to_numpy()) if not lists.null_count else np.array(
        [len(x) if x is not None else 0 for x in lists.to_pylist()], np.int64)
    fields = {flat.type.field(i).name: flat.field(i).to_numpy(zero_copy_only=False)
              for i in range(flat.type.num_fields)}
    return np.repeat(np.arange(len(lists)), counts), fields


def _texts_by_prefix(marked: DataFrame, min_words: int) -> DataFrame:
    """The pieces of text behind repeated prefixes that fit into a group.

    Equal pieces within a task are combined: the first goes on with its text, and
    each later one as a repeat that is known already (piece null), so a passage in
    many documents moves about once a task.
    """
    schema = pa.schema([*_MARKS, ("prefix", pa.int64()), ("piece", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], tuple[int, int, int]] = {}
        for batch in slices(batches):
            words = _Words(_texts(batch))
            row, piece = _listed(batch, "_pieces")
            order = np.lexsort((piece["at"], row))
            order = order[~piece["heavy"].astype(bool)[order]]
            row, at, n, prefix = row[order], piece["at"][order], piece["n"][order], piece["prefix"][order]
            doc, copy = batch["_doc"].to_numpy()[row], batch["_copy"].to_numpy()[row]
            first = words.first[row] + at
            node = words.runs(min_words)
            data, cut, known = words.bytes.tobytes(), [], np.zeros(len(row), bool)
            if len(seen) > SEEN_PIECES:
                seen = {}
            for i, (ends, place, start, end) in enumerate(zip(
                    zip(node[first].tolist(), node[first + n - 1].tolist(), strict=True),
                    zip(doc.tolist(), copy.tolist(), at.tolist(), strict=True),
                    words.start[first].tolist(), words.end[first + n + min_words - 2].tolist(), strict=True)):
                known[i] = seen.get(ends, place) < place
                cut.append(None if known[i] else data[start:end])
                if not known[i]:
                    seen[ends] = place
            # Known repeats that follow on from each other become one.
            joins = known & np.concatenate([[False], known[:-1] & (row[1:] == row[:-1]) & (at[1:] == at[:-1] + n[:-1])])
            begins = np.flatnonzero(~joins)
            n = np.add.reduceat(n, begins) if len(begins) else n
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[begins]), pa.array(copy[begins]), pa.array(at[begins], pa.int32()), pa.array(n, pa.int32()),
                 pa.array(np.where(known, copy, prefix)[begins]), pa.array(cut, pa.binary()).take(pa.array(begins))],
                schema=schema)

    return marked.mapInArrow(run, _MARKS_SQL + ", prefix bigint, piece binary")


def _subtree(rows: pa.Table, min_words: int) -> list[pa.RecordBatch]:
    """Runs of suffixes that start a repeat, from whole groups sorted by prefix and place."""
    told = rows["piece"].is_null()
    known, rows = rows.filter(told).select(_MARKS.names), rows.filter(pc.invert(told))
    keys = np.stack([rows[c].to_numpy() for c in ("prefix", "_doc", "_copy", "at")])
    new = np.ones(len(rows), bool)  # a document that is in the table twice doesn't repeat itself
    new[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    rows = rows.filter(pa.array(new))
    words = _Words(rows["piece"].to_pylist())
    n = rows["n"].to_numpy()
    row = np.repeat(np.arange(len(rows)), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    node = words.runs(min_words)[words.first[row] + nth]  # the node min_words deep above each suffix
    order = np.argsort(node, kind="stable")
    repeats = np.zeros(len(row), bool)
    repeats[order[1:]] = node[order[1:]] == node[order[:-1]]
    before = np.concatenate([[False], repeats[:-1]]) & (nth > 0)
    after = np.concatenate([repeats[1:], [False]]) & np.append(nth[1:] > 0, False)
    begins, ends = np.flatnonzero(repeats & ~before), np.flatnonzero(repeats & ~after)
    owner = row[begins]
    found = pa.table([rows["_doc"].to_numpy()[owner], rows["_copy"].to_numpy()[owner],
                      (rows["at"].to_numpy()[owner] + nth[begins]).astype(np.int32),
                      (ends - begins + 1).astype(np.int32)], schema=_MARKS)
    return pa.concat_tables([known, found]).combine_chunks().to_batches()


def _repeats_in_groups(pieces: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            prefix = batch["prefix"].to_numpy()
            changes = np.flatnonzero(np.diff(prefix)) + 1
            if held and len(prefix) and held[-1]["prefix"][-1].as_py() != prefix[0]:
                yield from _subtree(pa.Table.from_batches(held), min_words)
                held = []
            if len(changes):
                whole = pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
                yield from _subtree(whole, min_words)
                held = [batch.slice(changes[-1])]
            elif len(prefix):
                held.append(batch)
        if held:
            yield from _subtree(pa.Table.from_batches(held), min_words)

    grouped = pieces.repartition("prefix").sortWithinPartitions("prefix", "_doc", "_copy", "at")
    return grouped.mapInArrow(run, _MARKS_SQL)


def _repeats_of_common(marked: DataFrame, min_words: int) -> DataFrame:
    """Repeats among suffixes whose prefix is too common for one group."""
    schema = pa.schema([*_MARKS, ("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(_texts(batch))
            row, piece = _listed(batch, "_pieces")
            heavy = piece["heavy"].astype(bool)
            n = piece["n"][heavy]
            at = np.repeat(piece["at"][heavy], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            row = np.repeat(row[heavy], n)
            place = words.first[row] + at
            yield pa.RecordBatch.from_arrays(
                [batch["_doc"].take(pa.array(row)), batch["_copy"].take(pa.array(row)), pa.array(at, pa.int32()),
                 pa.array(np.ones(len(row)), pa.int32()), pa.array(words.runs(min_words)[place].view(np.int64)),
                 pa.array(words.runs(min_words, ~_ODD | np.uint64(1))[place].view(np.int64))], schema=schema)

    suffixes = (marked.where(F.exists("_pieces", lambda p: p["heavy"]))
                .mapInArrow(run, _MARKS_SQL + ", a bigint, b bigint"))
    place = F.struct("_doc", "_copy", "at")
    earliest = suffixes.groupBy("a", "b").agg(F.min(place).alias("earliest"))
    return suffixes.join(earliest.toDF("_a", "_b", "earliest"), F.col("a").eqNullSafe(F.col("_a"))
                         & F.col("b").eqNullSafe(F.col("_b"))).where(place != F.col("earliest")).select("_doc", "_copy", "at", "n")


def _without_marked(rows: DataFrame, min_words: int, schema: T.StructType) -> DataFrame:
    """Take the marked words out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = _Words(_texts(batch))
            row, mark = _listed(batch, "_marks")
            begins = words.first[row] + mark["at"]
            size = len(words.start) + 1
            cover = np.bincount(begins, minlength=size) - np.bincount(
                begins + mark["n"] + min_words - 1, minlength=size)
            kept = np.cumsum(cover)[:-1] == 0
            n_words = np.diff(words.first)
            n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[words.first])
            # Each kept word goes with the byte behind it, turned into a space.
            edges = np.zeros(len(words.bytes) + 1, np.int8)
            edges[words.start[kept]] += 1
            edges[words.end[kept] + 1] -= 1
            data = words.bytes.copy()
            data[words.end] = 32
            data = data[np.cumsum(edges, dtype=np.int8)[:-1].astype(bool)].tobytes()
            ends = np.concatenate([[0], np.cumsum(np.where(kept, words.end - words.start + 1, 0))])[words.first].tolist()
            texts = [data[a:max(a, b - 1)] if valid else None
                     for a, b, valid in zip(ends, ends[1:], batch["text"].is_valid().to_pylist(), strict=False)]
            made = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words, pa.int64()),
                    "n_removed": pa.array(n_words - n_kept, pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [made[f] if f in made else batch[f] for f in schema.names], names=schema.names)

    return rows.mapInArrow(run, schema)


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, prefix_words: int = PREFIX_WORDS,
                 group_rows: int = GROUP_ROWS) -> DataFrame:
    """Documents without the words of sequences that stand earlier in the corpus.

    A word goes if any `min_words` words in a row around it also start earlier: in a
    document with a smaller doc_id, or further ahead in the same one, overlaps
    included. So the first copy stays whole. What counts as earlier is judged on
    the texts as they came.

    Returns the columns of `docs`, with text holding the words left, joined by
    single spaces, and the counts n_words and n_removed. A null text stays null and
    has no words. Documents without a doc_id come first; those that share one are
    ordered by a hash of their texts, and rows with equal id and text are taken as
    one document, so none of them loses words to the others.
    """
    docs = docs.drop("n_words", "n_removed")
    keyed = docs.withColumn("_doc", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))).withColumn(
        "_copy", F.xxhash64("text"))
    pieces = _prefixes(keyed, min_words, prefix_words)
    # Null-safe joins shuffle anew instead of keeping the counts' layout; only then can
    # adaptive execution split a common prefix over tasks.
    counts = pieces.groupBy(F.col("prefix").alias("_prefix")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    listed = (pieces.join(counts, F.col("prefix").eqNullSafe(F.col("_prefix"))).groupBy("_doc", "_copy").agg(F.collect_list(
        F.struct("at", "n", "prefix", (F.col("_n") > group_rows).alias("heavy"))).alias("_pieces")))
    # All columns, so that the shuffle behind this join serves the last one too.
    marked = keyed.join(listed, ["_doc", "_copy"])
    marks = (_repeats_in_groups(_texts_by_prefix(marked, min_words), min_words)
             .unionByName(_repeats_of_common(marked, min_words))
             .groupBy("_doc", "_copy").agg(F.collect_list(F.struct("at", "n")).alias("_marks")))
    schema = T.StructType([*docs.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return _without_marked(keyed.join(marks, ["_doc", "_copy"], "left"), min_words, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeat removal takes from each document, and a digest of what it leaves."""
    docs = read_source(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeats(docs).select("doc_id", "n_words", "n_removed",
                                     F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
