"""CSV records that run over several lines inside quotes.

Whether a line starts inside quotes depends on all lines before it. Files are read
in parallel splits, so this is worked out in parts: each line, and from its lines
each split, says where it ends if it starts outside quotes and where if inside.
The splits of a file, a row each, are then followed in order, which tells every
split, and so every line, where it really starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A quote opens a field only at the field's start; elsewhere it is text.
_OPENING = r'(^|[;,])\s*"'
_QUOTED_FIELD = _OPENING + r'[^"]*+(?:""[^"]*+)*+"'


def leaves_quote_open(line: Column | str) -> Column:
    """Whether a line that starts outside quotes ends inside them."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, _QUOTED_FIELD, "$1").rlike(_OPENING)


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """(source_file, block, line_no, line) rows to one row per record.

    `block` is the split that a line was read from. A record has the number of its
    first line, and keeps its line feeds. A file whose last quote is never closed
    stays as it is, so that its reader can tell. Only the lines of files in which a
    quote stays open somewhere are shuffled, by split; a record is held in one task.
    """
    opened = lines.where(leaves_quote_open("line")).select("source_file").distinct()
    if opened.isEmpty():
        return lines.drop("block")
    plain = lines.join(opened, "source_file", "left_anti").drop("block")
    return plain.unionByName(_join(lines.join(opened, "source_file", "left_semi")))


def _join(lines: DataFrame) -> DataFrame:
    split = ["source_file", "block"]
    down = Window.partitionBy(*split).orderBy("line_no")
    from_outside, from_inside = leaves_quote_open("line"), leaves_quote_open(F.concat(F.lit('"'), "line"))
    # A line either ends the same way wherever it starts, or keeps or flips the side.
    marked = (lines.withColumn("_out", from_outside).withColumn("_in", from_inside)
              .withColumn("_flips", F.count_if(F.col("_out") & ~F.col("_in")).over(down))
              .withColumn("_fixed", F.last(F.when(F.col("_out") == F.col("_in"), F.struct(
                  F.col("_out").alias("side"), F.col("_flips").alias("at"))), ignorenulls=True).over(down)))

    def ends(start: bool) -> Column:
        side = F.coalesce("_fixed.side", F.lit(start))
        return side != ((F.col("_flips") - F.coalesce("_fixed.at", F.lit(0))) % 2 == 1)

    marked = marked.select(*split, "line_no", "line", F.struct(
        ends(False).alias("outside"), ends(True).alias("inside")).alias("_ends"))

    in_file = Window.partitionBy("source_file").orderBy("block")

    def follow(steps: Column) -> Column:
        return F.aggregate(steps, F.lit(False), lambda side, s: F.when(side, s["inside"]).otherwise(s["outside"]))

    splits = marked.groupBy(*split).agg(F.max_by("_ends", "line_no").alias("_ends"))
    starts = splits.select(
        *split, follow(F.collect_list("_ends").over(in_file.rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
        follow(F.collect_list("_ends").over(Window.partitionBy("source_file").orderBy("block").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("_unclosed"))

    before = F.lag("_ends").over(down)
    inside = F.when(before.isNull(), F.col("_start")).when(F.col("_start"), before["inside"]).otherwise(before["outside"])
    placed = (marked.join(starts, split).withColumn("_first", F.when(~inside | F.col("_unclosed"), F.col("line_no")))
              .withColumn("_record", F.last("_first", ignorenulls=True).over(down)))
    # A record that began in an earlier split.
    begun = placed.groupBy(*split).agg(F.max("_first").alias("_last")).select(*split, F.last(
        "_last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_begun"))
    listed = (placed.join(begun, split).groupBy("source_file", F.coalesce("_record", "_begun").alias("line_no"))
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_lines")))
    return listed.select("source_file", "line_no", F.array_join("_lines.line", "\n").alias("line"))
