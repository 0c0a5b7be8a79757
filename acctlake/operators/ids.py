"""Dense, increasing ids for new rows (the tables' AUTO_INCREMENT).

A global ``row_number()`` would pull every row into one task. Instead the rows
are range-partitioned on the ordering key and sorted inside each partition;
each row's position inside its partition plus the row count of all earlier
partitions gives its rank. The partitioned frame is checkpointed first, so the
range bounds and positions are fixed before they are counted and a retried
task cannot renumber anything. Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctlake.session import checkpoint_root

_PART_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition index above bit 33


def max_id(df: DataFrame, col: str) -> int:
    """Largest stored id, 0 when the table is empty."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def rank_rows(df: DataFrame, order_by: str, rank_col: str = "_rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1 for the smallest ``order_by`` value, dense over distinct rows.

    ``order_by`` must be unique in ``df``; the result does not depend on how
    the input is split or ordered.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n_parts, F.col(order_by))
        .sortWithinPartitions(order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.col("_part").cast("long") * F.lit(_PART_SHIFT))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_part", "_pos", "_offset")
    )


def assign_ids(rows: DataFrame, base: int | Column, id_col: str, order_by: str) -> DataFrame:
    """``id_col`` = ``base`` + rank of ``order_by`` (1 for the smallest)."""
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    ranked = rank_rows(rows, order_by)
    return ranked.withColumn(id_col, (base_col + F.col("_rank")).cast("long")).drop("_rank")


def assign_signup_ids(stored_users: DataFrame, signups: DataFrame) -> DataFrame:
    """Ids for a sign-up batch: stored maximum (0 if none) plus the rank of ``seq``."""
    base = max_id(stored_users, "id_usuario")
    return assign_ids(signups.select("seq"), base, "id_usuario", "seq").select("seq", "id_usuario")
