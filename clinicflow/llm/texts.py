"""Shared helpers: reading corpus tables and running Python over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Unicode white space, as the tokenizers' patterns define it. (Python's own class adds four
#: control characters.)
SPACE = r"\t-\r \x85\xa0  -     　"

#: Characters of text that one call of a text function gets at most, beyond its first text.
SLICE_CHARS = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def place(text: str) -> Column:
    """Where a text lies between 0 and 1 by its hash; a share of all different texts lies below that share."""
    return F.pmod(F.xxhash64(text), F.lit(1 << 30)) / float(1 << 30)


def sample_texts(df: DataFrame, text: str, most: int) -> DataFrame:
    """About `most` of the different texts in column `text`, chosen by a hash; copies count once."""
    count = df.agg(F.countDistinct(F.xxhash64(text))).first()[0]
    return df.where(place(text) < most / max(1, count)).select(text).distinct()


def slices(batch: pa.RecordBatch, texts: Sequence[str | None],
           most: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about `most` characters together, so temporary arrays stay small."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > most:
            yield start, i
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield start, batch.num_rows


def map_texts(df: DataFrame, keep: Sequence[str], text: str,
              make: Callable[[], Callable[[list[str | None]], dict]],
              added: str) -> DataFrame:
    """Columns `keep` of `df`, and the columns of the DDL string `added` computed from `text`.

    `make()` runs once a task and returns a function from a list of whole texts to one value
    list for each added column. Kept columns pass through as Arrow arrays, so 64-bit ids with
    nulls stay exact.
    """
    new = T._parse_datatype_string(added)
    schema = T.StructType([df.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema, compute = to_arrow_schema(schema), make()
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            for a, b in slices(batch, texts):
                got = compute(texts[a:b])
                arrays = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                arrays += [pa.array(got[f.name], type=out_schema.field(f.name).type)
                           for f in new.fields]
                yield pa.RecordBatch.from_arrays(
                    [x.cast(f.type) for x, f in zip(arrays, out_schema)], schema=out_schema)
            del batch, texts
            pa.default_memory_pool().release_unused()

    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)
