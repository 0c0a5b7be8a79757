"""Tables kept in ranges of ids, so that an update rewrites only the ranges it touches.

A ranged table is partitioned by a range of one id column. The partition column
is called ``<id column>_por_<width>`` and holds the id divided by the width,
rounded down, so the layout describes itself. Updates read the ranges that hold
their keys, and replace these folders alone.

The new rows of all touched ranges are written to the scratch folder first, and a
note beside the table says so until they are in place. After a stop in between,
the next update (or :func:`finish_update`) puts them in place before all else.
While folders are replaced, a reader may miss the one just being switched.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.schema import TableSpec
from acctlake.session import scratch_dir
from acctlake.sources.tables import conform, table_exists

MARK = "_por_"
ROWS_PER_RANGE = 1_000_000
LEAST_RANGES = 8


def write_ranged(df: DataFrame, path: str, spec: TableSpec, key: str | None = None, width: int | None = None) -> None:
    """Write ``df`` as a new table in ranges of ``key`` (the primary key by default), each ``width`` ids wide.

    Without ``width``, a range holds about a million rows.
    """
    key = key or spec.primary_key
    data = conform(df, spec)
    if width is None:
        found = data.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(key).alias("n")).first()
        ranges = max(LEAST_RANGES, math.ceil(found["n"] / ROWS_PER_RANGE))
        width = max(1, math.ceil((found["hi"] - found["lo"] + 1) / ranges)) if found["n"] else 1
    name = f"{key}{MARK}{width}"
    placed = data.withColumn(name, F.floor(F.col(key) / width)).repartition(F.col(name))
    placed.write.mode("errorifexists").partitionBy(name).parquet(path)


def range_of(stored: DataFrame) -> tuple[str, str, int]:
    """The partition column of a ranged table, the id column it is made of, and the width of a range."""
    name = next(column for column in stored.columns if MARK in column)
    key, width = name.rsplit(MARK, 1)
    return name, key, int(width)


def read_ranged(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    return spark.read.parquet(path).select(*spec.names)


def _note_path(path: str) -> str:
    return f"{path.rstrip('/')}.pendiente"


def _write_note(spark: SparkSession, path: str, note: dict) -> None:
    spark.createDataFrame([(json.dumps(note),)], "value string").coalesce(1).write.mode("overwrite").text(_note_path(path))


def _replace_ranges(spark: SparkSession, path: str, staged: str, name: str, emptied: list[int]) -> None:
    """Put the staged ranges in place; writing them again does no harm."""
    new = spark.read.parquet(staged)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(name).parquet(path)
    for part in emptied:
        # Replacing folders by their new content passes over those that have none.
        new.where("false").drop(name).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}={part}")


def finish_update(spark: SparkSession, path: str) -> None:
    """Put ranges in place that an update staged before it was stopped, if there are any."""
    if table_exists(spark, _note_path(path)) and (lines := spark.read.text(_note_path(path)).collect()):
        if note := json.loads(lines[0].value):
            _replace_ranges(spark, path, **note)
            _write_note(spark, path, {})


def update_ranges(
    spark: SparkSession, path: str, spec: TableSpec, ids: DataFrame, update: Callable[[DataFrame], DataFrame]
) -> int:
    """Replace the ranges of a table that hold one of ``ids`` by what ``update`` makes of their rows.

    ``ids`` has a single column, with values of the column the ranges are made
    of. ``update`` may change and drop rows, and move them between the ranges of
    ``ids``. Returns how many ranges were replaced. One number per touched range
    reaches the driver.
    """
    finish_update(spark, path)
    stored = spark.read.parquet(path)
    name, key, width = range_of(stored)
    part = F.floor(F.col(ids.columns[0]) / width).alias("part")
    touched = [row.part for row in ids.select(part).distinct().where("part IS NOT NULL").collect()]
    held = stored.where(F.col(name).isin(touched))
    present = {row[0] for row in held.select(name).distinct().collect()} if touched else set()
    if not present:
        return 0
    staged = scratch_dir(spark, "ranges")
    rows = update(held.select(*spec.names)).select(*spec.names)
    rows.withColumn(name, F.floor(F.col(key) / width)).repartition(F.col(name)).write.parquet(staged)
    left = {row[0] for row in spark.read.parquet(staged).select(name).distinct().collect()}
    note = {"staged": staged, "name": name, "emptied": sorted(present - left)}
    _write_note(spark, path, note)
    _replace_ranges(spark, path, **note)
    _write_note(spark, path, {})
    return len(present | left)
