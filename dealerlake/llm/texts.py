"""Helpers shared by the text operators: reading, slicing, sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text a task holds in Python structures at a time. A longer
# text is still taken whole, alone.
SLICE_CHARS = 1_000_000


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` over `value`, which is evaluated once a row.

    Catalyst copies an expression into each place that uses it; inside a
    lambda that would evaluate it again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_chars: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece stay near `max_chars`."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_chars
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


def map_texts(df: DataFrame, function: Callable[[pa.RecordBatch], dict[str, list]],
              schema: str, column: str = "text",
              max_chars: int = SLICE_CHARS) -> DataFrame:
    """Apply a function of bounded record batches, distributed by Spark.

    The function returns the columns of `schema` by name.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    types = df.sparkSession.createDataFrame([], schema).schema
    arrow = pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in types])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column, max_chars):
            made = function(piece)
            yield pa.RecordBatch.from_arrays(
                [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], arrow.field(n).type)
                 for n in names], schema=arrow)

    return df.mapInArrow(run, schema)


def _arrow_type(name: str) -> pa.DataType:
    if name.startswith("array<"):
        return pa.list_(_arrow_type(name[6:-1]))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "float": pa.float32(),
            "string": pa.string(), "boolean": pa.bool_()}[name]
