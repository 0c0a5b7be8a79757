"""Data layouts that let filters on credentials and users read less.

Parquet has no secondary indexes. The credential table is instead written

* partitioned by the state word each value equals ignoring case and accents
  (``estado_particion``: ``ACTIVO``, ``INACTIVO``, or ``OTRO`` for anything
  else), so a filter on a state reads one folder, and
* range-partitioned and sorted on ``ultima_sesion`` inside each folder, so each
  file and row group covers a narrow time range and its min/max statistics let
  a time-range filter skip the rest.

Users are partitioned by state word and active flag and sorted on
``apellido_clave``, the surname folded so that all spellings equal ignoring case
and accents lie together.

A third layout serves several filters on credentials equally: rows lie along a
curve through state, login time and owner (``posicion``, the interleaved bits of
each value's rank), so every file covers a narrow range of all three.

Timestamps are written as INT64 microseconds: Parquet keeps no usable
statistics for the legacy INT96 encoding, and without statistics no row group
can be skipped. Stored values are never changed; the added columns are derived
and dropped again on read.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, ci_equals, fold
from acctlake.functions.expressions import instant_literal
from acctlake.schema import CREDENCIAL, STATE_DOMAIN, USUARIO, TableSpec
from acctlake.sources.tables import conform, read_table

STATE_PARTITION = "estado_particion"
ACTIVE_PARTITION = "activo_particion"
SURNAME_KEY = "apellido_clave"
OTHER_STATE = "OTRO"
CURVE_POSITION = "posicion"
# Each column is cut into 2 ** CURVE_BITS ranges of about equally many rows.
CURVE_BITS = 8
# Rows that one task sorts and writes; small tables still get a few tasks.
ROWS_PER_TASK = 4_000_000
LEAST_TASKS = 8


def _state_partition(col: str) -> F.Column:
    """The domain word the value equals under the collation, OTRO for other values, NULL for NULL."""
    word = F.when(F.col(col).isNull(), F.lit(None).cast("string"))
    for state in STATE_DOMAIN:
        word = word.when(ci_equals(col, state), F.lit(state))
    return word.otherwise(F.lit(OTHER_STATE))


def _in_partition_of(state: str) -> F.Column:
    """Whether a row lies in the partition of every value equal to ``state`` ignoring case and accents."""
    word = F.lit(OTHER_STATE)
    for known in STATE_DOMAIN:
        word = F.when(ci_equals(F.lit(state), known), F.lit(known)).otherwise(word)
    return F.col(STATE_PARTITION) == word


def write_clustered(
    df: DataFrame,
    path: str,
    spec: TableSpec = CREDENCIAL,
    partition_by: str | None = "estado",
    sort_by: str = "ultima_sesion",
    partitions: int | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` laid out for filters on ``partition_by`` and ranges of ``sort_by``."""
    data = conform(df, spec)
    folders = []
    if partition_by is not None:
        data = data.withColumn(STATE_PARTITION, _state_partition(partition_by))
        folders = [STATE_PARTITION]
    _write_sorted(data, path, folders, sort_by, spec.primary_key, partitions, mode)


def _write_sorted(
    data: DataFrame, path: str, folders: list[str], sort_by: str, key: str, partitions: int | None, mode: str
) -> None:
    """Write ``data`` in folders, each file holding a narrow range of ``sort_by``; file counts follow the row count."""
    spark = data.sparkSession
    n = partitions or max(LEAST_TASKS, math.ceil(data.count() / ROWS_PER_TASK))
    # The key as second range column spreads rows with the same value, or none, over tasks.
    laid_out = data.repartitionByRange(n, F.col(sort_by), F.col(key)).sortWithinPartitions(*folders, sort_by)
    # Spark takes the timestamp type from the session only, not from the writer's options.
    previous = spark.conf.get("spark.sql.parquet.outputTimestampType")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    try:
        laid_out.write.mode(mode).partitionBy(*folders).parquet(path)
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", previous)


def _range_rank(value: F.Column, bounds: list[int]) -> F.Column:
    """How many of the ascending ``bounds`` lie at or below ``value``, by binary search; 0 for NULL."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(CURVE_BITS))))
    known = F.array(*(F.lit(bound).cast("long") for bound in bounds))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: at + F.when(value >= F.get(known, at + step - 1), step).otherwise(F.lit(0))
    )


def interleaved(ranks: list[str]) -> F.Column:
    """The position on the curve: the ranks' bits in turn, highest first."""
    position = F.lit(0).cast("long")
    for bit in range(CURVE_BITS):
        for place, rank in enumerate(reversed(ranks)):
            digit = F.shiftright(F.col(rank), bit).bitwiseAND(F.lit(1)).cast("long")
            position = position.bitwiseOR(F.shiftleft(digit, bit * len(ranks) + place))
    return position


def write_on_curve(df: DataFrame, path: str, partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write credentials so that filters on state, login time or owner each read a part of the files.

    The bounds of the ranges are approximate percentiles, so skewed values still
    spread evenly. :func:`read_clustered` reads the result.
    """
    data = conform(df, CREDENCIAL).withColumn(STATE_PARTITION, _state_partition("estado"))
    values = {"_login": F.unix_micros("ultima_sesion"), "_owner": F.col("usuario_id")}
    ranges = 1 << CURVE_BITS
    marks = [i / ranges for i in range(1, ranges)]
    found = data.agg(*(F.percentile_approx(value, marks, 10 * ranges).alias(name) for name, value in values.items())).first()
    # The few states take the highest bits, one half of the range for the first.
    state = F.lit(ranges - 1)
    for place, word in enumerate((*STATE_DOMAIN, OTHER_STATE)):
        state = F.when(F.col(STATE_PARTITION) == word, F.lit(ranges - (ranges >> place))).otherwise(state)
    ranked = data.withColumns(
        {"_state": state, **{name: _range_rank(value, found[name] or []) for name, value in values.items()}}
    )
    placed = ranked.withColumn(CURVE_POSITION, interleaved(["_state", *values])).drop("_state", *values)
    _write_sorted(placed, path, [], CURVE_POSITION, CREDENCIAL.primary_key, partitions, mode)


def write_clustered_users(df: DataFrame, path: str, partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Write users laid out for lookups by surname, active flag and state."""
    data = conform(df, USUARIO).withColumns(
        {
            STATE_PARTITION: _state_partition("estado"),
            ACTIVE_PARTITION: F.col("activo"),
            SURNAME_KEY: fold("apellido"),
        }
    )
    _write_sorted(data, path, [STATE_PARTITION, ACTIVE_PARTITION], SURNAME_KEY, USUARIO.primary_key, partitions, mode)


def read_clustered_users(
    spark: SparkSession,
    path: str,
    surname: str | None = None,
    active: bool | None = None,
    state: str | None = None,
) -> DataFrame:
    """Read the laid-out users, optionally those of a surname or state (ignoring case and accents) or an active flag.

    The folded surname skips files and row groups of other surnames; the stored
    value is then compared exactly.
    """
    df = spark.read.parquet(path)
    if surname is not None:
        key = spark.range(1).select(fold(F.lit(surname))).first()[0]
        df = df.where((F.col(SURNAME_KEY) == key) & ci_equals("apellido", surname))
    if active is not None:
        df = df.where((F.col(ACTIVE_PARTITION) == active) & (F.col("activo") == active))
    if state is not None:
        df = df.where(_in_partition_of(state) & ci_equals("estado", state))
    return df.select(*USUARIO.names)


def read_clustered(
    spark: SparkSession,
    path: str,
    state: str | None = None,
    lo: dt.datetime | None = None,
    hi: dt.datetime | None = None,
    spec: TableSpec = CREDENCIAL,
    owners: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the laid-out table, optionally filtered by state (collated), a login range (UTC) and a range of owner ids.

    The state filter is applied twice: on the partition column, which prunes
    folders or files, and exactly on the stored value under the collation.
    """
    df = spark.read.parquet(path)
    if state is not None:
        df = df.where(_in_partition_of(state))
        df = df.where(ci("estado") == F.lit(state))
    if lo is not None:
        df = df.where(F.col("ultima_sesion") >= instant_literal(lo))
    if hi is not None:
        df = df.where(F.col("ultima_sesion") <= instant_literal(hi))
    if owners is not None:
        df = df.where(F.col("usuario_id").between(*owners))
    return df.select(*spec.names)


def read_back(spark: SparkSession, path: str, spec: TableSpec = CREDENCIAL) -> DataFrame:
    """Every row of the laid-out table with the declared columns and types."""
    return read_table(spark, path, spec)
