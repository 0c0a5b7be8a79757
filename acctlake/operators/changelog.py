"""Visible results of a change log: net effect, snapshots and read-committed reads.

The change log holds one row per statement: its transaction, the commit order
of that transaction (NULL if it never committed), the statement order inside it,
the columns it wrote (``set_cols``) and their values. A column outside
``set_cols`` was not written, while a written column may be set to NULL.

The last write per user and column is a ``max_by`` over ``(commit_seq,
stmt_seq)`` with a NULL ordering where the column was not written. Spark's
``max_by`` ignores NULL orderings and combines partial results inside each
task, so a busy user holding a large share of the log is reduced before the
shuffle. Exact repeated statements share their ordering and values, so they
need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from acctlake.operators.ids import rank_rows
from acctlake.operators.joins import distinct_by_key
from acctlake.operators.ranges import add_numbers, add_previous, range_width
from acctlake.schema import USUARIO
from acctlake.session import partitions_for_rows

TRACKED = ("nombre", "activo")


def committed(changes: DataFrame, upto: int | Column | None = None, after: int | None = None) -> DataFrame:
    """Statements of committed transactions, optionally with ``after < commit_seq <= upto``."""
    cond = F.col("commit_seq").isNotNull()
    if upto is not None:
        cond = cond & (F.col("commit_seq") <= (upto if isinstance(upto, Column) else F.lit(upto)))
    if after is not None:
        cond = cond & (F.col("commit_seq") > F.lit(after))
    return changes.where(cond)


def _order() -> Column:
    return F.struct(F.col("commit_seq"), F.col("stmt_seq"))


def _sets(col: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_cols"), F.lit(col)), F.lit(False))


def last_writes(statements: DataFrame) -> DataFrame:
    """Per user, the last written value of each tracked column as a struct (NULL when never written)."""
    aggs = [
        F.max_by(F.struct(F.col(c).alias("v")), F.when(_sets(c), _order())).alias(f"_w_{c}") for c in TRACKED
    ]
    per_user = statements.groupBy("id_usuario").agg(*aggs)
    written = F.lit(False)
    for c in TRACKED:
        written = written | F.col(f"_w_{c}").isNotNull()
    return per_user.where(written)


def overlay_writes(target: DataFrame, writes: DataFrame) -> DataFrame:
    """``target`` with the last written values of :func:`last_writes` applied; unwritten columns kept."""
    return _overlay(target, writes, "left")


def _overlay(target: DataFrame, writes: DataFrame, how: str) -> DataFrame:
    return _written_over(target.join(writes, "id_usuario", how))


def _written_over(joined: DataFrame) -> DataFrame:
    """Rows with the values of their ``_w_<column>`` structs; columns without a write kept."""
    return joined.withColumns(
        {c: F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)) for c in TRACKED}
    ).drop(*[f"_w_{c}" for c in TRACKED])


def apply_committed(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Final name and flag of every stored user that a committed statement wrote."""
    stored = distinct_by_key(base.select("id_usuario", *TRACKED), "id_usuario")
    return _overlay(stored, last_writes(committed(changes)), "inner").select("id_usuario", *TRACKED)


def snapshot_as_of(base: DataFrame, changes: DataFrame, commit_seq: int | Column) -> DataFrame:
    """Every stored user as a repeatable-read snapshot at ``commit_seq`` sees it."""
    stored = distinct_by_key(base.select("id_usuario", *TRACKED), "id_usuario")
    return _overlay(stored, last_writes(committed(changes, upto=commit_seq)), "left").select("id_usuario", *TRACKED)


def apply_change_log(users: DataFrame, changes: DataFrame, after: int | None = None) -> DataFrame:
    """The usuario table after the committed statements (only those above ``after`` when resuming).

    One row per stored row; repeated rows stay repeated and other columns are unchanged.
    """
    return _overlay(users, last_writes(committed(changes, after=after)), "left").select(*USUARIO.names)


def high_water_mark(changes: DataFrame, after: int | None = None) -> int | None:
    """Largest committed ``commit_seq`` (above ``after``), or None when there is none."""
    value = committed(changes, after=after).agg(F.max("commit_seq")).first()[0]
    return None if value is None else int(value)


def saved_points(changes: DataFrame, points: int = 10) -> list[int]:
    """Commits that cut the log into ``points`` parts of equally many commits; the last commit is always one."""
    commits = committed(changes).select("commit_seq").distinct()
    ranked = rank_rows(commits, "commit_seq", "_rank")
    n = ranked.count()
    places = sorted({-(-i * n // points) for i in range(1, points + 1)} - {0})
    return sorted(row[0] for row in ranked.where(F.col("_rank").isin(places)).select("commit_seq").collect())


def states_at(base: DataFrame, changes: DataFrame, points: list[int]) -> DataFrame:
    """Every stored user as it stood at each of ``points`` (at least one, ascending), from one pass over the log.

    ``cambio`` tells whether the name or flag differs from the point before,
    or from the stored row at the first point. The log is reduced to one row per
    user and part before anything is carried from one part to the next.
    """
    stops = F.array(*map(F.lit, points)).cast("array<bigint>")
    part = F.element_at(F.filter(stops, lambda stop: stop >= F.col("commit_seq")), 1)
    last = [F.max_by(F.struct(F.col(c).alias("v")), F.when(_sets(c), _order())).alias(f"_w_{c}") for c in TRACKED]
    writes = committed(changes, upto=points[-1]).groupBy("id_usuario", part.alias("commit_seq")).agg(*last)
    stored = distinct_by_key(base.select("id_usuario", *TRACKED), "id_usuario")
    states = stored.select("*", F.explode(stops).alias("commit_seq")).join(writes, ["id_usuario", "commit_seq"], "left")
    history = Window.partitionBy("id_usuario").orderBy("commit_seq")
    carried = {f"_w_{c}": F.last(f"_w_{c}", ignorenulls=True).over(history) for c in TRACKED}
    values = {f"_now_{c}": F.when(F.col(f"_w_{c}").isNotNull(), F.col(f"_w_{c}.v")).otherwise(F.col(c)) for c in TRACKED}
    first = F.row_number().over(history) == 1
    changed = F.lit(False)
    for c in TRACKED:
        before = F.when(first, F.col(c)).otherwise(F.lag(f"_now_{c}").over(history))
        changed = changed | ~F.col(f"_now_{c}").eqNullSafe(before)
    return states.withColumns(carried).withColumns(values).select(
        "commit_seq", "id_usuario", *[F.col(f"_now_{c}").alias(c) for c in TRACKED], changed.alias("cambio")
    )


def compact_log(changes: DataFrame, horizon: int) -> DataFrame:
    """The committed log without the writes up to ``horizon`` that later ones up to it replace.

    Snapshots at ``horizon`` and later stay the same. A statement keeps the
    columns whose write stays, and goes if none does. Winning writes carry their
    values along, so the log isn't joined with itself.
    """
    order = [F.col("commit_seq"), F.col("stmt_seq"), F.col("txn_id")]
    last = [
        F.max_by(F.struct("txn_id", "commit_seq", "stmt_seq", F.lit(c).alias("col"), *TRACKED), F.when(_sets(c), F.struct(*order))).alias(c)
        for c in TRACKED
    ]
    early = committed(changes, upto=horizon).groupBy("id_usuario").agg(*last)
    winners = early.select("id_usuario", F.explode(F.array_compact(F.array(*TRACKED))).alias("w")).select("id_usuario", "w.*")
    kept = winners.groupBy("txn_id", "commit_seq", "stmt_seq", "id_usuario").agg(
        F.array_sort(F.collect_set("col")).alias("set_cols"),
        *[F.max(F.when(F.col("col") == c, F.col(c))).alias(c) for c in TRACKED],
    )
    written = F.array_sort(F.array_distinct(F.filter("set_cols", lambda c: c.isin(*TRACKED))))
    late = distinct_by_key(committed(changes, after=horizon), "txn_id", "stmt_seq").withColumn("set_cols", written)
    values = [F.when(F.array_contains("set_cols", c), F.col(c)).alias(c) for c in TRACKED]
    late = late.where(F.size("set_cols") > 0).select("txn_id", "commit_seq", "stmt_seq", "id_usuario", "set_cols", *values)
    return kept.select(late.columns).unionByName(late)


def read_committed(
    base: DataFrame,
    changes: DataFrame,
    reads: DataFrame,
    buckets: int | None = None,
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """What each read sees: per column, the last committed write at or before its position.

    An as-of lookup per user. Partitioning a window by user alone would put a
    busy user's whole history in one task, so commit positions are cut into
    ranges of equal width and the lookup runs in two bounded steps, like a
    parallel prefix scan:

    1. inside each (user, range) the reads are ordered among the writes and
       pick each column's last write before them in the same range;
    2. the last writes of each earlier range, a per-range aggregate, are carried
       forward with a window over the range summaries of one user.

    Without ``buckets``, the number of ranges grows with the log (one range per
    ``rows_per_bucket`` committed statements, at least 1024), so a range holds
    a bounded share of even the busiest user's writes. The number of tasks grows
    with the tables too. A read that finds neither keeps the stored value.
    """
    statements = committed(changes)
    width = range_width(statements, "commit_seq", buckets, rows_per_bucket)
    parts = partitions_for_rows(changes, reads, base)

    stored = base.select("id_usuario", *TRACKED).repartition(parts, "id_usuario").distinct()
    known_reads = (
        reads.select("read_id", "id_usuario", "position")
        .distinct()
        .join(stored.select("id_usuario"), "id_usuario", "left_semi")
        .withColumn("b", F.floor(F.col("position") / width))
    )
    written = {f"_w_{c}": F.when(_sets(c), F.struct(F.col(c).alias("v"))) for c in TRACKED}
    writes = statements.withColumns({"b": F.floor(F.col("commit_seq") / width), **written})

    # Step 1: last writes before the read inside its own range.
    union = writes.select(
        "id_usuario", "b", F.col("commit_seq").alias("pos"), F.lit(0).alias("kind"), "stmt_seq", *written
    ).unionByName(
        known_reads.select("id_usuario", "b", F.col("position").alias("pos"), F.lit(1).alias("kind"), "read_id"),
        allowMissingColumns=True,
    )
    in_range = Window.partitionBy("id_usuario", "b").orderBy("pos", "kind", "stmt_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = (
        union.repartition(parts, "id_usuario", "b")
        .withColumns({w: F.last(w, ignorenulls=True).over(in_range) for w in written})
        .where(F.col("kind") == 1)
        .select("read_id", "id_usuario", "b", *written)
    )

    # Step 2: carry the last writes of earlier ranges forward.
    summaries = (
        writes.select("id_usuario", "b", "commit_seq", "stmt_seq", *written)
        .repartition(parts, "id_usuario", "b")
        .groupBy("id_usuario", "b")
        .agg(*[F.max_by(w, F.when(F.col(w).isNotNull(), _order())).alias(w) for w in written])
        .withColumn("kind", F.lit(1))
    )
    markers = known_reads.select("id_usuario", "b").distinct().withColumn("kind", F.lit(0))
    earlier = Window.partitionBy("id_usuario").orderBy("b", "kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        summaries.unionByName(markers, allowMissingColumns=True)
        .repartition(parts, "id_usuario")
        .withColumns({f"_carried{w}": F.last(w, ignorenulls=True).over(earlier) for w in written})
        .where(F.col("kind") == 0)
        .select("id_usuario", "b", *[f"_carried{w}" for w in written])
    )

    seen = local.join(carry, ["id_usuario", "b"], "left").select(
        "read_id", "id_usuario", *[F.coalesce(w, f"_carried{w}").alias(w) for w in written]
    )
    return _written_over(seen.join(stored, "id_usuario")).select("read_id", "id_usuario", *TRACKED)


def user_version_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each stored user's name and flag, with the commits between which it held.

    Version 0 is the stored row. A commit that leaves both values as they were
    starts no version. Busy users are worked out in ranges of commits.
    """
    statements = committed(changes)
    width = range_width(statements, "commit_seq")
    stored = distinct_by_key(base.select("id_usuario", *TRACKED), "id_usuario")
    last_in_commit = [
        F.max_by(F.struct(F.col(c).alias("v")), F.when(_sets(c), F.struct("stmt_seq", "txn_id"))).alias(f"new_{c}")
        for c in TRACKED
    ]
    commits = statements.groupBy("id_usuario", "commit_seq").agg(*last_in_commit)
    steps = add_previous(commits, "id_usuario", "commit_seq", width, [f"new_{c}" for c in TRACKED]).join(
        stored, "id_usuario"
    )
    changed, after = F.lit(False), []
    for c in TRACKED:
        old = F.when(F.col(f"previous_new_{c}").isNotNull(), F.col(f"previous_new_{c}.v")).otherwise(F.col(c))
        new = F.when(F.col(f"new_{c}").isNotNull(), F.col(f"new_{c}.v")).otherwise(old)
        changed = changed | ~new.eqNullSafe(old)
        after.append(new.alias(c))
    versions = steps.where(changed).select("id_usuario", "commit_seq", *after)
    start = stored.select("id_usuario", F.lit(None).cast("long").alias("commit_seq"), *TRACKED)
    return add_numbers(start.unionByName(versions), "id_usuario", "commit_seq", width).select(
        "id_usuario",
        (F.col("nth") - 1).alias("version"),
        F.col("commit_seq").alias("valid_from"),
        F.col("next_position").alias("valid_to"),
        *TRACKED,
    )


def lock_order_conflicts(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Pairs of users that some transactions lock in ascending and others in descending id order.

    A transaction locks a user at its first statement that writes a column of
    it. The log is dealt out by transaction, never by user, since one user may
    hold a large share of it. Whether users are stored is asked only of the
    pairs in conflict.
    """
    parts = partitions_for_rows(changes)
    locks = (
        changes.where(F.size("set_cols") > 0)
        .select("txn_id", "id_usuario", "stmt_seq")
        .repartition(parts, "txn_id")
        .groupBy("txn_id", "id_usuario")
        .agg(F.min("stmt_seq").alias("at"))
    )
    low = locks.select("txn_id", F.col("id_usuario").alias("id_menor"), F.col("at").alias("_low"))
    high = locks.select("txn_id", F.col("id_usuario").alias("id_mayor"), F.col("at").alias("_high"))
    conflicts = (
        low.join(high, "txn_id")
        .where(F.col("id_menor") < F.col("id_mayor"))
        .repartition(parts, "id_menor", "id_mayor")
        .groupBy("id_menor", "id_mayor")
        .agg(
            F.count_if(F.col("_low") < F.col("_high")).alias("ascendentes"),
            F.count_if(F.col("_low") > F.col("_high")).alias("descendentes"),
        )
        .where((F.col("ascendentes") > 0) & (F.col("descendentes") > 0))
    )
    for column in ("id_menor", "id_mayor"):
        conflicts = conflicts.join(users.select(F.col("id_usuario").alias(column)), column, "left_semi")
    return conflicts.select("id_menor", "id_mayor", "ascendentes", "descendentes")
