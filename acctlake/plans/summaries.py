"""Account reports that add up: each load leaves partial counts, and a report merges them.

A summary table holds, per load, the counts of the rows it added: users by state
and active flag and without a name, credentials by day of last login and state,
and a sketch of the usernames. A report after a load reads that load's rows and
the partial counts, never the rows of earlier loads.

Loads give new rows ids above all stored ones, so the rows still to be counted
are those above the largest id counted. Counts of rows that were changed or
deleted since are not corrected; begin a new summary after such an update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import fold, group_spellings, sql_fold
from acctlake.functions.expressions import utc_day
from acctlake.operators.aggregates import any_blank
from acctlake.schema import CREDENCIAL, USUARIO, TableSpec
from acctlake.session import scratch_dir
from acctlake.sources.tables import read_input, table_exists

PARTIALS = "tabla string, columna string, dia date, valor string, total bigint, hasta bigint, usernames binary"
# Base-2 logarithm of the sketch's registers; 14 gives an error of about 1 %.
SKETCH_REGISTERS = 14


def _partials(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PARTIALS).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], PARTIALS)


def _uncounted(stored: DataFrame, spec: TableSpec, counted: int | None) -> tuple[DataFrame, int | None]:
    """The rows above the largest id counted, and their largest id; rows that arrive meanwhile wait for the next call."""
    key = F.col(spec.primary_key)
    new = stored if counted is None else stored.where(key > counted)
    newest = new.agg(F.max(key)).first()[0]
    return new.where(key <= newest), newest


def _counts(table: str, column: str | Column, newest: int, day: str = "CAST(NULL AS date)", sketch: str = "CAST(NULL AS binary)") -> list[Column]:
    column = F.lit(column) if isinstance(column, str) else column
    return [
        F.lit(table).alias("tabla"), column.alias("columna"), F.expr(day).alias("dia"), F.col("valor"), F.col("total"),
        F.lit(newest).cast("long").alias("hasta"), F.expr(sketch).alias("usernames"),
    ]


def count_new_rows(spark: SparkSession, folder: str, path: str) -> None:
    """Add the partial counts of users and credentials loaded since the last call to the summary at ``path``."""
    counted = {row.tabla: row.hasta for row in _partials(spark, path).groupBy("tabla").agg(F.max("hasta").alias("hasta")).collect()}
    parts = []
    users, newest = _uncounted(read_input(spark, folder, USUARIO.name), USUARIO, counted.get(USUARIO.name))
    if newest is not None:
        nameless = F.when(any_blank(["nombre", "apellido"]), "true").otherwise("false")
        kinds = {"estado": F.col("estado"), "activo": F.col("activo").cast("string"), "sin_nombre": nameless}
        each = F.explode(F.array(*(F.struct(F.lit(name).alias("columna"), value.alias("valor")) for name, value in kinds.items())))
        values = users.select(each.alias("v")).groupBy("v.columna", "v.valor").agg(F.count(F.lit(1)).alias("total"))
        parts.append(values.select(_counts(USUARIO.name, F.col("columna"), newest)))
        rows = users.agg(
            F.count(F.lit(1)).alias("total"), F.hll_sketch_agg(fold("username"), F.lit(SKETCH_REGISTERS)).alias("sketch")
        ).withColumn("valor", F.lit(None).cast("string"))
        parts.append(rows.select(_counts(USUARIO.name, "filas", newest, sketch="sketch")))
    creds, newest = _uncounted(read_input(spark, folder, CREDENCIAL.name), CREDENCIAL, counted.get(CREDENCIAL.name))
    if newest is not None:
        logins = creds.groupBy(utc_day(F.col("ultima_sesion")).alias("dia"), F.col("estado").alias("valor"))
        parts.append(logins.agg(F.count(F.lit(1)).alias("total")).select(_counts(CREDENCIAL.name, "estado", newest, day="dia")))
    if parts:
        added = parts[0]
        for part in parts[1:]:
            added = added.unionByName(part)
        # One file, so that a load is counted whole or not at all.
        added.coalesce(1).write.mode("append").parquet(path)


def totals(spark: SparkSession, path: str) -> DataFrame:
    """The counts of all loads together; values equal ignoring case and accents are one, shown by the smallest spelling."""
    keys = ["tabla", "columna", "dia"]
    spellings = _partials(spark, path).groupBy(*keys, "valor").agg(F.sum("total").alias("total"))
    return group_spellings(spellings, keys, "valor", ["total"])


def distinct_usernames(spark: SparkSession, path: str) -> int:
    """About how many usernames differ by more than case and accents, from the loads' sketches."""
    sketches = _partials(spark, path).where("usernames IS NOT NULL")
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("usernames"))).first()[0] or 0


def account_totals(spark: SparkSession, folder: str, summary: str | None = None) -> DataFrame:
    """Bring the summary up to date with the stored tables and return its totals."""
    summary = summary or f"{scratch_dir(spark, 'account_totals')}/resumen"
    count_new_rows(spark, folder, summary)
    return totals(spark, summary)


ACCOUNT_TOTALS_SQL = f"""
SELECT 'usuario' AS tabla, 'filas' AS columna, CAST(NULL AS DATE) AS dia, CAST(NULL AS VARCHAR) AS valor,
       CAST(count(*) AS BIGINT) AS total
FROM usuario HAVING count(*) > 0
UNION ALL SELECT 'usuario', 'estado', NULL, min(estado), count(*) FROM usuario GROUP BY {sql_fold('estado')}
UNION ALL SELECT 'usuario', 'activo', NULL, CAST(activo AS VARCHAR), count(*) FROM usuario GROUP BY activo
UNION ALL SELECT 'usuario', 'sin_nombre', NULL, CAST(sin AS VARCHAR), count(*)
  FROM (SELECT coalesce(nombre, '') = '' OR coalesce(apellido, '') = '' AS sin FROM usuario) GROUP BY sin
UNION ALL SELECT 'credencial_acceso', 'estado', CAST(make_timestamp(epoch_us(ultima_sesion)) AS DATE), min(estado), count(*)
  FROM credencial_acceso GROUP BY 3, {sql_fold('estado')}
"""
