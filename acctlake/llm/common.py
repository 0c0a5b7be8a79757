"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows handed to Python code at once; a slice of long texts stays small.
SLICE_ROWS = 256

Columns = dict[str, list]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_columns(
    df: DataFrame, start: Callable[[], Callable[[Columns], Columns]], schema: str, rows: int = SLICE_ROWS
) -> DataFrame:
    """Run Python code over ``df`` without a shuffle, a slice of rows at a time.

    ``start`` runs once per task and returns the function that turns a dict of
    input columns into a dict of output columns (any number of rows). ``schema``
    is the DDL of the result; ``rows`` is the size of a slice.
    """
    fields = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = start()
        for batch in batches:
            for first in range(0, batch.num_rows, rows):
                out = step(batch.slice(first, rows).to_pydict())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], type=field.type) for field in arrow], schema=arrow
                )

    return df.mapInArrow(run, fields)


def crc_fold(key: str, folds: int) -> Column:
    """A reproducible fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def sampled(df: DataFrame, key: str, rows: int, total: int, seed: int = 0) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, chosen by a hash of ``key``; all of them if there are fewer."""
    if total <= rows:
        return df
    buckets = 1 << 30
    return df.filter(F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)) < int(buckets * rows / total))
