"""Values along the history of a key, worked out range by range.

A window over all rows of one key gathers a busy key's whole history in one
task. Positions are therefore cut into ranges: a window runs inside each range
of a key, and a second one over a single summary row per range carries what
earlier and later ranges add. Rows without a position come before all others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BEFORE_ALL = -(1 << 62)


def range_width(df: DataFrame, position: str, ranges: int | None = None, rows_per_range: int = 1_000_000) -> int:
    """How many positions a range spans: one range per ``rows_per_range`` rows, at least 1024, or ``ranges`` in all."""
    found = df.agg(F.min(position).alias("lo"), F.max(position).alias("hi"), F.count(position).alias("n")).first()
    if not found["n"]:
        return 1
    ranges = ranges or max(1024, math.ceil(found["n"] / rows_per_range))
    return max(1, math.ceil((found["hi"] - found["lo"] + 1) / ranges))


def _ranged(rows: DataFrame, position: str, width: int) -> DataFrame:
    return rows.withColumn("_range", F.coalesce(F.floor(F.col(position) / width), F.lit(BEFORE_ALL)))


def add_previous(rows: DataFrame, key: str, position: str, width: int, columns: list[str]) -> DataFrame:
    """Add ``previous_<column>``: the last value of each column, NULLs skipped, in earlier rows of the key.

    A position occurs once per key.
    """
    ranged = _ranged(rows, position, width)
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col(position))).alias(c) for c in columns]
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy(key, "_range")
        .agg(*last)
        .select(key, "_range", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in columns])
    )
    within = Window.partitionBy(key, "_range").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    previous = {
        f"previous_{c}": F.coalesce(F.last(c, ignorenulls=True).over(within), F.col(f"_carried_{c}")) for c in columns
    }
    return (
        ranged.join(carried, [key, "_range"]).withColumns(previous).drop("_range", *[f"_carried_{c}" for c in columns])
    )


def add_numbers(rows: DataFrame, key: str, position: str, width: int) -> DataFrame:
    """Add ``nth``, the row's place in its key's history from 1, and ``next_position``, NULL for the last row."""
    ranged = _ranged(rows, position, width)
    by_range = Window.partitionBy(key).orderBy("_range")
    around = (
        ranged.groupBy(key, "_range")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min(position).alias("_first"))
        .select(
            key,
            "_range",
            F.coalesce(F.sum("_rows").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lead("_first").over(by_range).alias("_after"),
        )
    )
    within = Window.partitionBy(key, "_range").orderBy(position)
    return (
        ranged.join(around, [key, "_range"])
        .withColumns(
            {
                "nth": F.col("_before") + F.row_number().over(within),
                "next_position": F.coalesce(F.lead(position).over(within), F.col("_after")),
            }
        )
        .drop("_range", "_before", "_after")
    )
