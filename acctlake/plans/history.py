"""Jobs over the change log of user updates: net effect, snapshots, reads and resumable apply."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.operators import changelog
from acctlake.schema import USUARIO
from acctlake.session import scratch_dir
from acctlake.sources.tables import read_input, read_own, table_path, write_table

MARK_FILE = "_marca_commit.json"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def apply_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Final name and flag of every stored user a committed statement wrote."""
    return changelog.apply_committed(_t(spark, folder, "usuario"), _t(spark, folder, "cambios"))


_STMTS = "(SELECT DISTINCT * FROM cambios WHERE commit_seq IS NOT NULL{extra})"


def _last_write_sql(col: str, extra: str = "") -> str:
    return f"""(SELECT id_usuario, {col} FROM (
      SELECT id_usuario, {col},
             row_number() OVER (PARTITION BY id_usuario ORDER BY commit_seq DESC, stmt_seq DESC) AS rn
      FROM {_STMTS.format(extra=extra)} WHERE list_contains(set_cols, '{col}')) WHERE rn = 1)"""


def _overlay_sql(extra: str = "", inner: bool = False) -> str:
    nombre = _last_write_sql("nombre", extra)
    activo = _last_write_sql("activo", extra)
    where = "WHERE n.id_usuario IS NOT NULL OR a.id_usuario IS NOT NULL" if inner else ""
    return f"""
SELECT u.id_usuario,
       CASE WHEN n.id_usuario IS NOT NULL THEN n.nombre ELSE u.nombre END AS nombre,
       CASE WHEN a.id_usuario IS NOT NULL THEN a.activo ELSE u.activo END AS activo
FROM (SELECT DISTINCT id_usuario, nombre, activo FROM usuario) u
LEFT JOIN {nombre} n ON n.id_usuario = u.id_usuario
LEFT JOIN {activo} a ON a.id_usuario = u.id_usuario
{where}
"""


APPLY_COMMITTED_SQL = _overlay_sql(inner=True)


def snapshot_as_of(spark: SparkSession, folder: str, commit_seq: int | None = None) -> DataFrame:
    """Every stored user as a snapshot pinned at ``commit_seq`` sees it.

    Without ``commit_seq`` the snapshot is pinned half way through the
    committed range of the log, computed from the log itself.
    """
    changes = _t(spark, folder, "cambios")
    if commit_seq is None:
        commit_seq = midpoint_commit(changes)
    return changelog.snapshot_as_of(_t(spark, folder, "usuario"), changes, commit_seq)


def midpoint_commit(changes: DataFrame) -> int:
    """Half way between the smallest and largest committed ``commit_seq`` (0 when none)."""
    row = changelog.committed(changes).agg(F.min("commit_seq"), F.max("commit_seq")).first()
    if row[0] is None:
        return 0
    return (int(row[0]) + int(row[1])) // 2


_MIDPOINT = "(SELECT (min(commit_seq) + max(commit_seq)) // 2 FROM cambios WHERE commit_seq IS NOT NULL)"
SNAPSHOT_AS_OF_SQL = _overlay_sql(extra=f" AND commit_seq <= {_MIDPOINT}")


def read_committed(spark: SparkSession, folder: str) -> DataFrame:
    """What each recorded read sees under read-committed isolation."""
    return changelog.read_committed(_t(spark, folder, "usuario"), _t(spark, folder, "cambios"), _t(spark, folder, "lecturas"))


def _asof_sql(col: str) -> str:
    return f"""(SELECT r.read_id, w.{col}, w.id_usuario IS NOT NULL AS hit FROM lecturas r
  ASOF LEFT JOIN (
    SELECT id_usuario, commit_seq, arg_max({col}, stmt_seq) AS {col} FROM (
      SELECT id_usuario, commit_seq, stmt_seq, {col} FROM {_STMTS.format(extra="")}
      WHERE list_contains(set_cols, '{col}'))
    GROUP BY id_usuario, commit_seq) w
  ON r.id_usuario = w.id_usuario AND r.position >= w.commit_seq)"""


READ_COMMITTED_SQL = f"""
SELECT r.read_id, r.id_usuario,
       CASE WHEN n.hit THEN n.nombre ELSE u.nombre END AS nombre,
       CASE WHEN a.hit THEN a.activo ELSE u.activo END AS activo
FROM lecturas r
JOIN (SELECT DISTINCT id_usuario, nombre, activo FROM usuario) u ON u.id_usuario = r.id_usuario
JOIN {_asof_sql('nombre')} n ON n.read_id = r.read_id
JOIN {_asof_sql('activo')} a ON a.read_id = r.read_id
"""


def apply_change_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply all committed transactions, write the new usuario table and record the applied mark."""
    out = out or scratch_dir(spark, "apply_change_log")
    return apply_and_record(spark, _t(spark, folder, "usuario"), _t(spark, folder, "cambios"), out, after=None)


APPLY_CHANGE_LOG_SQL = f"""
SELECT u.id_usuario, u.eliminado, u.username,
       CASE WHEN n.id_usuario IS NOT NULL THEN n.nombre ELSE u.nombre END AS nombre,
       u.apellido, u.email, u.fecha_registro,
       CASE WHEN a.id_usuario IS NOT NULL THEN a.activo ELSE u.activo END AS activo, u.estado
FROM usuario u
LEFT JOIN {_last_write_sql('nombre')} n ON n.id_usuario = u.id_usuario
LEFT JOIN {_last_write_sql('activo')} a ON a.id_usuario = u.id_usuario
"""


def apply_and_record(
    spark: SparkSession, users: DataFrame, changes: DataFrame, out: str, after: int | None
) -> DataFrame:
    """Write ``users`` after the commits above ``after``, then the new mark; return the written table.

    The mark is written only once the table write has succeeded, so a stop in
    between leaves the previous mark and the next run applies the same commits
    again, which gives the same rows.
    """
    mark = changelog.high_water_mark(changes, after=after)
    new_users = changelog.apply_change_log(users, changes, after=after)
    write_table(new_users, table_path(out, USUARIO.name), USUARIO, "create")
    record_mark(spark, out, mark if mark is not None else after)
    return read_own(spark, out, USUARIO)


def record_mark(spark: SparkSession, folder: str, mark: int | None) -> None:
    """Store the largest applied ``commit_seq`` next to the table, as a one-row JSON dataset."""
    payload = json.dumps({"commit_seq": mark})
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{folder.rstrip('/')}/{MARK_FILE}"
    )


def read_mark(spark: SparkSession, folder: str) -> int | None:
    """The recorded mark of ``folder``, or None when nothing was applied yet."""
    path = f"{folder.rstrip('/')}/{MARK_FILE}"
    try:
        rows = spark.read.text(path).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    if not rows:
        return None
    value = json.loads(rows[0]["value"])["commit_seq"]
    return None if value is None else int(value)


def resume_change_log_apply(
    spark: SparkSession, folder: str, out: str | None = None, state: str | None = None
) -> DataFrame:
    """Apply only the commits above the mark recorded in ``state`` (the folder of the last applied table).

    ``state`` holds the usuario table and the mark of an earlier run; without
    it, the stored tables of ``folder`` count as having nothing applied. The
    result is written to ``out`` with its new mark.
    """
    out = out or scratch_dir(spark, "resume_change_log_apply")
    changes = _t(spark, folder, "cambios")
    if state is None:
        users, after = _t(spark, folder, "usuario"), None
    else:
        users, after = _t(spark, state, "usuario"), read_mark(spark, state)
    return apply_and_record(spark, users, changes, out, after=after)


def user_version_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every version of each user's name and active flag, with the commits between which it held."""
    path = table_path(out or scratch_dir(spark, "user_version_history"), "usuario_versiones")
    versions = changelog.user_version_history(_t(spark, folder, "usuario"), _t(spark, folder, "cambios"))
    versions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _value_at_commit_sql(col: str) -> str:
    return f"""(SELECT id_usuario, commit_seq, first({col} ORDER BY stmt_seq DESC, txn_id DESC) AS v, true AS hit
      FROM cambios WHERE commit_seq IS NOT NULL AND list_contains(set_cols, '{col}') GROUP BY ALL)"""


USER_VERSION_HISTORY_SQL = f"""
WITH stored AS (SELECT DISTINCT id_usuario, nombre, activo FROM usuario),
points AS (
  SELECT id_usuario, NULL::BIGINT AS commit_seq FROM stored
  UNION
  SELECT id_usuario, commit_seq FROM cambios
  WHERE commit_seq IS NOT NULL AND id_usuario IN (SELECT id_usuario FROM stored)),
written AS (
  SELECT p.id_usuario, p.commit_seq,
         CASE WHEN p.commit_seq IS NULL THEN {{'v': s.nombre}} WHEN n.hit THEN {{'v': n.v}} END AS n,
         CASE WHEN p.commit_seq IS NULL THEN {{'v': s.activo}} WHEN a.hit THEN {{'v': a.v}} END AS a
  FROM points p JOIN stored s ON s.id_usuario = p.id_usuario
  LEFT JOIN {_value_at_commit_sql('nombre')} n ON n.id_usuario = p.id_usuario AND n.commit_seq = p.commit_seq
  LEFT JOIN {_value_at_commit_sql('activo')} a ON a.id_usuario = p.id_usuario AND a.commit_seq = p.commit_seq),
filled AS (
  SELECT id_usuario, commit_seq, last_value(n IGNORE NULLS) OVER w AS n, last_value(a IGNORE NULLS) OVER w AS a
  FROM written WINDOW w AS (PARTITION BY id_usuario ORDER BY commit_seq NULLS FIRST)),
changed AS (
  SELECT * FROM filled
  WINDOW w AS (PARTITION BY id_usuario ORDER BY commit_seq NULLS FIRST)
  QUALIFY commit_seq IS NULL OR n.v IS DISTINCT FROM lag(n.v) OVER w OR a.v IS DISTINCT FROM lag(a.v) OVER w)
SELECT id_usuario, row_number() OVER w - 1 AS version, commit_seq AS valid_from, lead(commit_seq) OVER w AS valid_to,
       n.v AS nombre, a.v AS activo
FROM changed WINDOW w AS (PARTITION BY id_usuario ORDER BY commit_seq NULLS FIRST)
"""


def lock_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users that transactions lock in opposite orders, which is how updates come to deadlock."""
    return changelog.lock_order_conflicts(_t(spark, folder, "usuario"), _t(spark, folder, "cambios"))


LOCK_ORDER_CONFLICTS_SQL = """
WITH locks AS (
  SELECT txn_id, id_usuario, min(stmt_seq) AS at FROM cambios
  WHERE len(set_cols) > 0 AND id_usuario IN (SELECT id_usuario FROM usuario) GROUP BY ALL)
SELECT a.id_usuario AS id_menor, b.id_usuario AS id_mayor,
       count(*) FILTER (a.at < b.at) AS ascendentes, count(*) FILTER (a.at > b.at) AS descendentes
FROM locks a JOIN locks b ON a.txn_id = b.txn_id AND a.id_usuario < b.id_usuario
GROUP BY ALL HAVING ascendentes > 0 AND descendentes > 0
"""


def save_user_states(spark: SparkSession, folder: str, out: str | None = None, points: int = 10) -> DataFrame:
    """Save the full state of all users at ``points`` places of the change log, for :func:`read_saved_state`.

    Returns the saved commits with the number of active users, and of users
    that changed since the commit saved before.
    """
    out = out or scratch_dir(spark, "save_user_states")
    users, changes = _t(spark, folder, USUARIO.name), _t(spark, folder, "cambios")
    commits = changelog.saved_points(changes, points)
    path = table_path(out, SAVED_POINTS)
    if commits:
        states = table_path(out, SAVED_STATES)
        changelog.states_at(users, changes, commits).repartition("commit_seq", "id_usuario").write.mode(
            "errorifexists"
        ).partitionBy("commit_seq").parquet(states)
        # Only this folder makes the states count as saved.
        spark.read.parquet(states).groupBy(F.col("commit_seq").cast("long")).agg(
            F.count_if("activo").alias("activos"), F.count_if("cambio").alias("cambiados")
        ).write.parquet(path)
    else:
        spark.createDataFrame([], "commit_seq long, activos long, cambiados long").write.parquet(path)
    return spark.read.parquet(path)


SAVED_POINTS, SAVED_STATES = "puntos_guardados", "estados_guardados"


def read_saved_state(spark: SparkSession, folder: str, saved: str, commit_seq: int) -> DataFrame:
    """Every stored user as a snapshot at ``commit_seq`` sees it, from the nearest saved state and the commits after it.

    ``saved`` is the folder that :func:`save_user_states` wrote. Before the first
    saved commit, the stored users are the start.
    """
    points = spark.read.parquet(table_path(saved, SAVED_POINTS))
    start = points.where(F.col("commit_seq") <= commit_seq).agg(F.max("commit_seq")).first()[0]
    changes = _t(spark, folder, "cambios")
    if start is None:
        return changelog.snapshot_as_of(_t(spark, folder, USUARIO.name), changes, commit_seq)
    state = spark.read.parquet(table_path(saved, SAVED_STATES)).where(F.col("commit_seq") == start)
    later = changelog.committed(changes, upto=commit_seq, after=start)
    return changelog.overlay_writes(state.select("id_usuario", *changelog.TRACKED), changelog.last_writes(later))


SAVE_USER_STATES_SQL = """
WITH log AS (SELECT DISTINCT * FROM cambios WHERE commit_seq IS NOT NULL),
ranked AS (SELECT commit_seq, row_number() OVER (ORDER BY commit_seq) AS place, count(*) OVER () AS n
           FROM (SELECT DISTINCT commit_seq FROM log)),
points AS (SELECT DISTINCT commit_seq FROM ranked, range(1, 11) AS i(i) WHERE place = (i * n + 9) // 10),
stored AS (SELECT DISTINCT id_usuario, nombre, activo FROM usuario),
grid AS (SELECT * FROM stored, points),
names AS (SELECT g.id_usuario, g.commit_seq, arg_max({'v': l.nombre}, (l.commit_seq, l.stmt_seq)) AS w
          FROM grid g JOIN log l ON l.id_usuario = g.id_usuario AND l.commit_seq <= g.commit_seq
          WHERE list_contains(l.set_cols, 'nombre') GROUP BY ALL),
flags AS (SELECT g.id_usuario, g.commit_seq, arg_max({'v': l.activo}, (l.commit_seq, l.stmt_seq)) AS w
          FROM grid g JOIN log l ON l.id_usuario = g.id_usuario AND l.commit_seq <= g.commit_seq
          WHERE list_contains(l.set_cols, 'activo') GROUP BY ALL),
states AS (SELECT g.id_usuario, g.commit_seq, g.nombre AS first_nombre, g.activo AS first_activo,
                  CASE WHEN n.w IS NULL THEN g.nombre ELSE n.w.v END AS nombre,
                  CASE WHEN f.w IS NULL THEN g.activo ELSE f.w.v END AS activo
           FROM grid g LEFT JOIN names n USING (id_usuario, commit_seq) LEFT JOIN flags f USING (id_usuario, commit_seq)),
steps AS (SELECT *, lag(nombre, 1, first_nombre) OVER w AS old_nombre, lag(activo, 1, first_activo) OVER w AS old_activo
          FROM states WINDOW w AS (PARTITION BY id_usuario ORDER BY commit_seq))
SELECT commit_seq, count(*) FILTER (activo) AS activos,
       count(*) FILTER (nombre IS DISTINCT FROM old_nombre OR activo IS DISTINCT FROM old_activo) AS cambiados
FROM steps GROUP BY commit_seq
"""


def compact_change_log(spark: SparkSession, folder: str, out: str | None = None, horizon: int | None = None) -> DataFrame:
    """Write the change log without overwritten and uncommitted writes; states from ``horizon`` on stay readable.

    Without ``horizon``, it lies half way through the committed range.
    """
    path = table_path(out or scratch_dir(spark, "compact_change_log"), "cambios")
    changes = _t(spark, folder, "cambios")
    horizon = midpoint_commit(changes) if horizon is None else horizon
    changelog.compact_log(changes, horizon).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


COMPACT_CHANGE_LOG_SQL = f"""
WITH writes AS (
  SELECT DISTINCT txn_id, commit_seq, stmt_seq, id_usuario, nombre, activo, col
  FROM (SELECT *, unnest(set_cols) AS col FROM cambios WHERE commit_seq IS NOT NULL) WHERE col IN ('nombre', 'activo')),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY id_usuario, col, commit_seq <= {_MIDPOINT}
                               ORDER BY commit_seq DESC, stmt_seq DESC, txn_id DESC) AS place FROM writes)
SELECT txn_id, commit_seq, stmt_seq, id_usuario, list_sort(list(col)) AS set_cols,
       max(nombre) FILTER (col = 'nombre') AS nombre, bool_or(activo) FILTER (col = 'activo') AS activo
FROM kept WHERE commit_seq > {_MIDPOINT} OR place = 1
GROUP BY txn_id, commit_seq, stmt_seq, id_usuario
"""
