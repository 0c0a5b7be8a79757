"""What changed between two versions of a table, and how to apply it to a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import same_ci
from acctlake.operators.constraints import sorted_names
from acctlake.operators.joins import distinct_by_key
from acctlake.operators.ranges import range_width
from acctlake.schema import TableSpec

DELETE, INSERT, UPDATE = "delete", "insert", "update"


def _same(column: str, spec: TableSpec, a: Column, b: Column) -> Column:
    return same_ci(a, b) if column in spec.state_columns else a.eqNullSafe(b)


def _in_changed_ranges(old: DataFrame, new: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The rows of both versions in ranges of ids whose checksums differ."""
    width = range_width(old, spec.primary_key)
    old, new = (df.select(*spec.names).withColumn("_range", F.floor(F.col(spec.primary_key) / width)) for df in (old, new))
    checksum = F.sum(F.xxhash64(*spec.names).cast("decimal(38,0)"))
    sums = [df.groupBy("_range").agg(checksum.alias("_sum")) for df in (old, new)]
    both = sums[0].join(sums[1].withColumnRenamed("_sum", "_new"), "_range", "full")
    changed = both.where(~F.col("_sum").eqNullSafe(F.col("_new"))).select("_range")
    return tuple(df.join(changed, "_range", "left_semi").drop("_range") for df in (old, new))


def table_changes(old: DataFrame, new: DataFrame, spec: TableSpec, owner: str) -> DataFrame:
    """One row per key that differs between two versions of a table, with its new values in ``nuevo``.

    ``changed_columns`` lists the columns of an updated row whose values
    differ; states are compared ignoring case and accents. ``owner`` is the
    column with the user that a row belongs to. Checksums over ranges of ids
    come first, so only ranges that differ are compared row by row.
    """
    key = spec.primary_key
    old, new = (distinct_by_key(df, key) for df in _in_changed_ranges(old, new, spec))
    before = old.select(F.col(key).alias("row_id"), F.struct(*spec.names).alias("_old"))
    after = new.select(F.col(key).alias("row_id"), F.struct(*spec.names).alias("nuevo"))
    differing = sorted_names([(c, ~_same(c, spec, F.col(f"_old.{c}"), F.col(f"nuevo.{c}"))) for c in spec.names])
    both = F.col("_old").isNotNull() & F.col("nuevo").isNotNull()
    return (
        before.join(after, "row_id", "full")
        .select(
            F.lit(spec.name).alias("table_name"),
            "row_id",
            F.coalesce(f"_old.{owner}", f"nuevo.{owner}").alias("usuario_id"),
            F.when(F.col("nuevo").isNull(), DELETE).when(F.col("_old").isNull(), INSERT).otherwise(UPDATE).alias("operation"),
            F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            "nuevo",
        )
        .where(~both | (F.size("changed_columns") > 0))
    )


def apply_changes(rows: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """``rows`` after the updates and deletions of :func:`table_changes`; applying them again changes nothing."""
    marked = rows.join(changes.select(F.col("row_id").alias(spec.primary_key), "operation", "changed_columns", "nuevo"), spec.primary_key, "left")
    kept = marked.where(F.coalesce(F.col("operation") != DELETE, F.lit(True)))
    changed = {
        c: F.when(F.array_contains("changed_columns", c), F.col(f"nuevo.{c}")).otherwise(F.col(c))
        for c in spec.names
        if c != spec.primary_key
    }
    return kept.withColumns(changed).select(*spec.names)
