"""Bulk updates, state propagation, retry logging and cascades over the stored tables.

Jobs that change a table write its new version to ``out`` (a new folder; the
input folder is never overwritten) and return what their query reports.
Validation runs as an action on the written candidate before anything that
depends on it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import sql_fold
from acctlake.functions.expressions import DEFAULT_AS_OF, as_of_literal, minus_days
from acctlake.operators import cascade, rules, updates
from acctlake.operators.constraints import ConstraintViolation
from acctlake.operators.differences import apply_changes, table_changes
from acctlake.operators.joins import distinct_users
from acctlake.plans.quality import validated_write
from acctlake.schema import CREDENCIAL, LOG_ERRORES, USUARIO
from acctlake.session import scratch_dir, stage
from acctlake.sources.ranged import update_ranges, write_ranged
from acctlake.sources.tables import aside_of, copy_once, publish, read_input, read_own, table_exists, table_path, write_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def _write_and_read(spark: SparkSession, df: DataFrame, out: str, spec) -> DataFrame:
    write_table(df, table_path(out, spec.name), spec, "create")
    return read_own(spark, out, spec)


def update_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Users after the state requests, latest request per user winning, values verbatim."""
    return updates.update_by_key(
        _t(spark, folder, "usuario"), _t(spark, folder, "solicitud_estado"), "id_usuario", "seq", ["estado"]
    )


_LATEST_STATE = """(SELECT id_usuario, estado FROM (
    SELECT id_usuario, estado, row_number() OVER (PARTITION BY id_usuario ORDER BY seq DESC) AS rn
    FROM solicitud_estado) WHERE rn = 1)"""
UPDATE_BY_KEY_SQL = f"""
SELECT u.id_usuario, u.eliminado, u.username, u.nombre, u.apellido, u.email, u.fecha_registro, u.activo,
       CASE WHEN w.id_usuario IS NOT NULL THEN w.estado ELSE u.estado END AS estado
FROM usuario u LEFT JOIN {_LATEST_STATE} w ON u.id_usuario = w.id_usuario
"""


def propagate_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of users whose latest state request turns them INACTIVO."""
    users = _t(spark, folder, "usuario")
    new_users = updates.update_by_key(users, _t(spark, folder, "solicitud_estado"), "id_usuario", "seq", ["estado"])
    return rules.propagate_user_state(users, new_users, _t(spark, folder, "credencial_acceso"))


PROPAGATE_USER_STATE_SQL = f"""
WITH o AS (SELECT DISTINCT id_usuario, estado FROM usuario),
     changed AS (
       SELECT o.id_usuario FROM o JOIN {_LATEST_STATE} w ON o.id_usuario = w.id_usuario
       WHERE ({sql_fold('o.estado')}) IS DISTINCT FROM ({sql_fold('w.estado')})
         AND {sql_fold('w.estado')} = 'inactivo')
SELECT c.id_credencial, c.usuario_id, c.estado AS estado_antes, 'INACTIVO' AS estado_despues
FROM credencial_acceso c WHERE c.usuario_id IN (SELECT id_usuario FROM changed)
"""


def rotate_passwords(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Changed columns of credentials whose latest password request applies."""
    return updates.rotate_passwords(
        _t(spark, folder, "credencial_acceso"), _t(spark, folder, "usuario"), _t(spark, folder, "solicitud_password"), as_of
    )


_LATEST_PASSWORD = """(SELECT usuario_id, hash_password, salt FROM (
    SELECT usuario_id, hash_password, salt, row_number() OVER (PARTITION BY usuario_id ORDER BY seq DESC) AS rn
    FROM solicitud_password) WHERE rn = 1)"""
_BLOCKED = f"""({sql_fold('c.estado')} = 'activo' AND c.usuario_id IN
    (SELECT id_usuario FROM usuario WHERE {sql_fold('estado')} = 'inactivo'))"""
ROTATE_PASSWORDS_SQL = f"""
SELECT c.id_credencial, c.usuario_id, w.hash_password, w.salt,
       TIMESTAMP '2025-10-22 12:00:00' AS ultimo_cambio, false AS requiere_reset
FROM credencial_acceso c JOIN {_LATEST_PASSWORD} w ON c.usuario_id = w.usuario_id
WHERE NOT {_BLOCKED}
"""


def apply_password_requests(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the credential table after the password requests, and the rejected requests with a reason."""
    out = out or scratch_dir(spark, "apply_password_requests")
    new_creds, rejected = updates.apply_password_requests(
        _t(spark, folder, "credencial_acceso"), _t(spark, folder, "usuario"), _t(spark, folder, "solicitud_password"), as_of
    )
    rejected.write.mode("errorifexists").parquet(table_path(out, "solicitud_password_rechazada"))
    return _write_and_read(spark, new_creds, out, CREDENCIAL)


APPLY_PASSWORD_REQUESTS_SQL = f"""
SELECT id_credencial, eliminado, usuario_id, estado, ultima_sesion,
       CASE WHEN a THEN w_hash ELSE hash_password END AS hash_password,
       CASE WHEN a THEN w_salt ELSE salt END AS salt,
       CASE WHEN a THEN TIMESTAMP '2025-10-22 12:00:00' ELSE ultimo_cambio END AS ultimo_cambio,
       CASE WHEN a THEN false ELSE requiere_reset END AS requiere_reset
FROM (SELECT c.*, w.usuario_id IS NOT NULL AND NOT {_BLOCKED} AS a, w.hash_password AS w_hash, w.salt AS w_salt
      FROM credencial_acceso c LEFT JOIN {_LATEST_PASSWORD} w ON c.usuario_id = w.usuario_id)
"""


def force_password_reset(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Flag credentials whose password is older than ``days``, or of unknown age, for a reset; all of them or none.

    One ACTIVO credential of an INACTIVO user among them refuses the update
    whole, and no credential table is written. Returns the credentials of the
    update, whether each breaks the rule, and whether the update was applied.
    """
    out = out or scratch_dir(spark, "force_password_reset")
    old = F.col("ultimo_cambio").isNull() | (F.col("ultimo_cambio") < minus_days(as_of_literal(as_of), days))
    creds, users = _t(spark, folder, CREDENCIAL.name), _t(spark, folder, USUARIO.name)
    updated = creds.where(old)
    breaking = rules.illegal_activations(updated, users).select("id_credencial").distinct()
    flagged = creds.withColumn("requiere_reset", F.when(old, F.lit(True)).otherwise(F.col("requiere_reset")))
    try:
        validated_write(flagged, breaking, table_path(out, CREDENCIAL.name), CREDENCIAL)
        applied = True
    except ConstraintViolation:
        applied = False
    return updated.join(breaking.withColumn("breaks_rule", F.lit(True)), "id_credencial", "left").select(
        "id_credencial",
        "usuario_id",
        "ultimo_cambio",
        F.coalesce("breaks_rule", F.lit(False)).alias("breaks_rule"),
        F.lit(applied).alias("applied"),
    )


FORCE_PASSWORD_RESET_SQL = f"""
SELECT id_credencial, usuario_id, ultimo_cambio, breaks_rule, NOT bool_or(breaks_rule) OVER () AS applied
FROM (SELECT id_credencial, usuario_id, ultimo_cambio, coalesce({_BLOCKED}, false) AS breaks_rule
      FROM credencial_acceso c
      WHERE ultimo_cambio IS NULL OR ultimo_cambio < TIMESTAMP '2025-10-22 12:00:00' - INTERVAL 90 DAY)
"""


def set_active_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Active flag before and after for every stored user with a winning flag request."""
    return updates.set_active_flag(_t(spark, folder, "usuario"), _t(spark, folder, "solicitud_activo"))


_LATEST_FLAG = """(SELECT id_usuario, activo FROM (
    SELECT id_usuario, activo, row_number() OVER (PARTITION BY id_usuario ORDER BY seq DESC) AS rn
    FROM solicitud_activo WHERE activo IS NOT NULL) WHERE rn = 1)"""
SET_ACTIVE_FLAG_SQL = f"""
SELECT u.id_usuario, u.activo AS activo_antes, w.activo AS activo_despues
FROM (SELECT DISTINCT id_usuario, activo FROM usuario) u JOIN {_LATEST_FLAG} w ON u.id_usuario = w.id_usuario
"""


def attempt_log(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Retry warnings and final errors from the recorded attempts, appended to the error log of ``out``.

    The new rows get ``id_log`` values above the stored maximum. Where ``out``
    has no error log yet, it starts as a copy of the stored one.
    """
    entries = updates.attempt_log(_t(spark, folder, "intentos"), as_of)
    out = out or scratch_dir(spark, "attempt_log")
    _append_log(spark, folder, out, entries)
    return entries


def _append_log(spark: SparkSession, folder: str, out: str, entries: DataFrame) -> None:
    path = table_path(out, LOG_ERRORES.name)
    copy_once(_t(spark, folder, "log_errores"), path, LOG_ERRORES)
    write_table(updates.log_rows_with_ids(entries, _t(spark, out, LOG_ERRORES.name)), path, LOG_ERRORES, "append")


ATTEMPT_LOG_SQL = """
WITH a AS (SELECT DISTINCT * FROM intentos)
SELECT request_id, id_usuario, TIMESTAMP '2025-10-22 12:00:00' AS fecha_hora,
       'p_actualizar_estado_activo_usuario' AS procedimiento, 'WARN' AS nivel, 1213 AS codigo_sql,
       '40001' AS estado_sql, 'Deadlock al cambiar activo. Intento ' || CAST(attempt AS VARCHAR) AS mensaje_error,
       attempt AS intentos
FROM a WHERE failed
UNION ALL
SELECT request_id, id_usuario, TIMESTAMP '2025-10-22 12:00:00', 'p_actualizar_estado_activo_usuario', 'ERROR',
       1213, '40001',
       'FALLO DEFINITIVO: No se pudo cambiar activo de usuario ' || CAST(id_usuario AS VARCHAR) || ' tras 3 intentos', 3
FROM a WHERE failed AND attempt BETWEEN 1 AND 3
GROUP BY request_id, id_usuario HAVING count(DISTINCT attempt) = 3
"""


def apply_flag_requests_with_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply flag requests whose attempts did not run out; append their retry log rows."""
    out = out or scratch_dir(spark, "apply_flag_requests_with_log")
    attempts = _t(spark, folder, "intentos")
    new_users = updates.apply_flag_requests(_t(spark, folder, "usuario"), _t(spark, folder, "solicitud_activo"), attempts)
    result = _write_and_read(spark, new_users, out, USUARIO)
    _append_log(spark, folder, out, updates.attempt_log(attempts))
    return result


APPLY_FLAG_REQUESTS_WITH_LOG_SQL = """
WITH exhausted AS (
  SELECT request_id FROM (SELECT DISTINCT * FROM intentos)
  WHERE failed AND attempt BETWEEN 1 AND 3 GROUP BY request_id HAVING count(DISTINCT attempt) = 3),
w AS (SELECT id_usuario, activo FROM (
  SELECT id_usuario, activo, row_number() OVER (PARTITION BY id_usuario ORDER BY seq DESC) AS rn
  FROM solicitud_activo WHERE activo IS NOT NULL AND seq NOT IN (SELECT request_id FROM exhausted)) WHERE rn = 1)
SELECT u.id_usuario, u.eliminado, u.username, u.nombre, u.apellido, u.email, u.fecha_registro,
       CASE WHEN w.id_usuario IS NOT NULL THEN w.activo ELSE u.activo END AS activo, u.estado
FROM usuario u LEFT JOIN w ON u.id_usuario = w.id_usuario
"""


def apply_state_requests(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Apply state requests in order, write users, credentials and rejected requests; summary per user."""
    out = out or scratch_dir(spark, "apply_state_requests")
    requests = _t(spark, folder, "solicitud_estado")
    users = _t(spark, folder, "usuario")
    transitions = stage(updates.state_transitions(requests, users), "state-transitions")
    summary, new_users, new_creds = updates.apply_state_transitions(users, _t(spark, folder, "credencial_acceso"), transitions)
    updates.rejected_state_requests(requests).write.mode("errorifexists").parquet(
        table_path(out, "solicitud_estado_rechazada")
    )
    summary_path = table_path(out, "resumen_estado")
    summary.write.mode("errorifexists").parquet(summary_path)
    write_table(new_users, table_path(out, USUARIO.name), USUARIO, "create")
    write_table(new_creds, table_path(out, CREDENCIAL.name), CREDENCIAL, "create")
    return spark.read.parquet(summary_path)


_STATE_TRANSITIONS = f"""stored AS (SELECT DISTINCT id_usuario, estado FROM usuario),
r AS (
  SELECT DISTINCT seq, id_usuario,
         CASE WHEN {sql_fold('estado')} = 'activo' THEN 'ACTIVO'
              WHEN {sql_fold('estado')} = 'inactivo' THEN 'INACTIVO' END AS estado
  FROM solicitud_estado WHERE id_usuario IN (SELECT id_usuario FROM stored)),
a AS (SELECT * FROM r WHERE estado IS NOT NULL),
o AS (
  SELECT a.*, lag(a.estado) OVER (PARTITION BY a.id_usuario ORDER BY a.seq) AS prev,
         row_number() OVER (PARTITION BY a.id_usuario ORDER BY a.seq) AS k,
         row_number() OVER (PARTITION BY a.id_usuario ORDER BY a.seq DESC) AS last_k
  FROM a),
t AS (
  SELECT o.id_usuario, max(CASE WHEN last_k = 1 THEN o.estado END) AS estado,
         bool_or(o.estado = 'INACTIVO' AND CASE WHEN k = 1
             THEN s.estado IS NULL OR {sql_fold('s.estado')} <> 'inactivo' ELSE prev <> 'INACTIVO' END) AS deact
  FROM o JOIN stored s ON s.id_usuario = o.id_usuario GROUP BY o.id_usuario)"""
APPLY_STATE_REQUESTS_SQL = f"""
WITH {_STATE_TRANSITIONS}
SELECT t.id_usuario, t.estado,
       CAST((SELECT count(*) FROM credencial_acceso c
             WHERE t.deact AND c.usuario_id = t.id_usuario AND {sql_fold('c.estado')} <> 'inactivo') AS BIGINT)
         AS credenciales_inactivadas
FROM t
"""


def cascade_delete(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete requested users and, by cascade, their credentials; write both tables."""
    out = out or scratch_dir(spark, "cascade_delete")
    removed, kept_users, kept_creds = cascade.cascade_delete(
        _t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), _t(spark, folder, "bajas")
    )
    removed_path = table_path(out, "bajas_aplicadas")
    removed.write.mode("errorifexists").parquet(removed_path)
    write_table(kept_users, table_path(out, USUARIO.name), USUARIO, "create")
    write_table(kept_creds, table_path(out, CREDENCIAL.name), CREDENCIAL, "create")
    return spark.read.parquet(removed_path)


CASCADE_DELETE_SQL = """
SELECT DISTINCT 'usuario' AS table_name, id_usuario AS row_id, id_usuario AS usuario_id FROM usuario
WHERE id_usuario IN (SELECT id_usuario FROM bajas)
UNION ALL
SELECT 'credencial_acceso', id_credencial, usuario_id FROM credencial_acceso
WHERE usuario_id IN (SELECT id_usuario FROM bajas)
"""


def cascade_rekey(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Plan id changes; write users and credentials with the new ids only when every id stays unique."""
    out = out or scratch_dir(spark, "cascade_rekey")
    users = _t(spark, folder, "usuario")
    creds = _t(spark, folder, "credencial_acceso")
    plan_path = table_path(out, "plan_ids")
    cascade.rekey_plan(users, _t(spark, folder, "mapa_ids")).write.mode("errorifexists").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    if plan.where("duplicate").limit(1).count() == 0:
        new_users, new_creds = cascade.apply_rekey(users, creds, plan)
        write_table(new_users, table_path(out, USUARIO.name), USUARIO, "create")
        write_table(new_creds, table_path(out, CREDENCIAL.name), CREDENCIAL, "create")
    return plan


CASCADE_REKEY_SQL = """
WITH m AS (SELECT old_id, count(DISTINCT new_id) AS targets, min(new_id) AS target FROM mapa_ids GROUP BY old_id),
p AS (
  SELECT u.id_usuario AS old_id,
         CASE WHEN m.targets = 1 THEN m.target ELSE u.id_usuario END AS new_id,
         coalesce(m.targets > 1, false) AS conflict
  FROM (SELECT DISTINCT id_usuario FROM usuario) u LEFT JOIN m ON m.old_id = u.id_usuario)
SELECT old_id, new_id, conflict, count(*) OVER (PARTITION BY new_id) > 1 AS duplicate FROM p
"""


def credential_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's state changes under the state requests, and which of them deactivated credentials."""
    return updates.credential_state_history(
        _t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), _t(spark, folder, "solicitud_estado")
    )


CREDENTIAL_STATE_HISTORY_SQL = f"""
WITH {_STATE_TRANSITIONS},
h AS (
  SELECT o.id_usuario, o.seq, coalesce(o.prev, s.estado) AS antes, o.estado AS despues
  FROM o JOIN stored s ON s.id_usuario = o.id_usuario),
c AS (
  SELECT *, row_number() OVER (PARTITION BY id_usuario ORDER BY seq) AS orden,
         row_number() OVER (PARTITION BY id_usuario, despues ORDER BY seq) AS nth_of_state
  FROM h WHERE antes IS NULL OR {sql_fold('antes')} <> lower(despues))
SELECT id_usuario, orden, seq, antes AS estado_antes, despues AS estado_despues,
       despues = 'INACTIVO' AND nth_of_state = 1 AND id_usuario IN (
         SELECT usuario_id FROM credencial_acceso WHERE estado IS NULL OR {sql_fold('estado')} <> 'inactivo')
         AS desactiva_credenciales
FROM c
"""


def nightly_account_update(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply the day's state, flag and password requests and deletions, in this order, and publish the new tables.

    Each stage works on the tables that the one before left. Users,
    credentials, the error log and the rejected requests are written next to
    ``out`` and appear there together at the end, so readers see all of them or
    none; a run that stopped can be repeated. Returns the remaining credentials
    with the flag and state of their users.
    """
    out = out or scratch_dir(spark, "nightly_account_update")
    aside = aside_of(out)
    users, creds = _t(spark, folder, USUARIO.name), _t(spark, folder, CREDENCIAL.name)
    states, passwords = _t(spark, folder, "solicitud_estado"), _t(spark, folder, "solicitud_password")
    attempts = _t(spark, folder, "intentos")

    transitions = stage(updates.state_transitions(states, users), "state-transitions")
    _, users, creds = updates.apply_state_transitions(users, creds, transitions)
    users = updates.apply_flag_requests(users, _t(spark, folder, "solicitud_activo"), attempts)
    creds, rejected = updates.apply_password_requests(creds, users, passwords, as_of)
    _, users, creds = cascade.cascade_delete(users, creds, _t(spark, folder, "bajas"))

    updates.rejected_state_requests(states).write.parquet(table_path(aside, "solicitud_estado_rechazada"))
    rejected.write.parquet(table_path(aside, "solicitud_password_rechazada"))
    _append_log(spark, folder, aside, updates.attempt_log(attempts, as_of))
    write_table(users, table_path(aside, USUARIO.name), USUARIO, "create")
    write_table(creds, table_path(aside, CREDENCIAL.name), CREDENCIAL, "create")
    publish(spark, aside, out)

    return credentials_with_owners(read_own(spark, out, USUARIO), read_own(spark, out, CREDENCIAL))


def credentials_with_owners(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Each credential with the flag and state of its user, NULL without one."""
    owners = distinct_users(users, ["activo", "estado"]).select(
        F.col("id_usuario").alias("usuario_id"), F.col("activo").alias("usuario_activo"), F.col("estado").alias("usuario_estado")
    )
    return creds.join(owners, "usuario_id", "left").select(
        "id_credencial", "usuario_id", "estado", "hash_password", "salt", "ultimo_cambio", "requiere_reset",
        "usuario_activo", "usuario_estado",
    )


_NIGHTLY = f"""
WITH {_STATE_TRANSITIONS},
flags AS ({APPLY_FLAG_REQUESTS_WITH_LOG_SQL}),
owners AS (
  SELECT DISTINCT f.id_usuario, f.activo, CASE WHEN t.id_usuario IS NULL THEN f.estado ELSE t.estado END AS estado
  FROM flags f LEFT JOIN t ON t.id_usuario = f.id_usuario),
creds AS (
  SELECT c.* REPLACE (CASE WHEN t.deact THEN 'INACTIVO' ELSE c.estado END AS estado),
         u.activo AS usuario_activo, u.estado AS usuario_estado, w.hash_password AS new_hash, w.salt AS new_salt,
         w.usuario_id IS NOT NULL AS requested
  FROM credencial_acceso c LEFT JOIN t ON t.id_usuario = c.usuario_id LEFT JOIN owners u ON u.id_usuario = c.usuario_id
  LEFT JOIN {_LATEST_PASSWORD} w ON w.usuario_id = c.usuario_id
  WHERE c.usuario_id NOT IN (SELECT id_usuario FROM bajas)),
judged AS (
  SELECT *, requested AND NOT coalesce({sql_fold('estado')} = 'activo' AND {sql_fold('usuario_estado')} = 'inactivo', false)
         AS applies FROM creds)
"""
NIGHTLY_ACCOUNT_UPDATE_SQL = f"""{_NIGHTLY}
SELECT id_credencial, usuario_id, estado, CASE WHEN applies THEN new_hash ELSE hash_password END AS hash_password,
       CASE WHEN applies THEN new_salt ELSE salt END AS salt,
       CASE WHEN applies THEN TIMESTAMP '2025-10-22 12:00:00' ELSE ultimo_cambio END AS ultimo_cambio,
       CASE WHEN applies THEN false ELSE requiere_reset END AS requiere_reset, usuario_activo, usuario_estado
FROM judged
"""


def account_change_feed(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every stored row that the nightly update changes; copies of both tables are updated from these changes alone.

    ``out`` receives the changes with their new values (``cambios_usuario`` and
    ``cambios_credencial_acceso``), and holds a copy of both tables in ranges of
    user ids, started from the stored ones if there is none. Ranges without a
    changed row are left as they are.
    """
    out = out or scratch_dir(spark, "account_change_feed")
    new = scratch_dir(spark, "nightly-tables")
    nightly_account_update(spark, folder, new, as_of)
    feed = None
    for spec, owner in ((USUARIO, "id_usuario"), (CREDENCIAL, "usuario_id")):
        old, path = _t(spark, folder, spec.name), table_path(out, f"cambios_{spec.name}")
        table_changes(old, read_own(spark, new, spec), spec, owner).write.mode("errorifexists").parquet(path)
        changes = spark.read.parquet(path)
        copy = table_path(out, spec.name)
        if not table_exists(spark, copy):
            aside = aside_of(copy)
            write_ranged(old, aside, spec, owner)
            publish(spark, aside, copy)
        update_ranges(spark, copy, spec, changes.select("usuario_id"), lambda rows: apply_changes(rows, changes, spec))
        listed = changes.drop("nuevo")
        feed = listed if feed is None else feed.unionByName(listed)
    return feed


def _changed_sql(columns: dict[str, str]) -> str:
    """The sorted names of columns whose old and new SQL expressions (``old|new``) differ."""
    cases = (f"CASE WHEN {pair.replace('|', ' IS DISTINCT FROM ')} THEN '{name}' END" for name, pair in columns.items())
    return f"list_sort(list_filter([{', '.join(cases)}], lambda x: x IS NOT NULL))"


_CHANGED_USER = _changed_sql({"activo": "o.activo|n.activo", "estado": f"{sql_fold('o.estado')}|{sql_fold('n.estado')}"})
_CHANGED_CREDENTIAL = _changed_sql(
    {
        "estado": f"{sql_fold('o.estado')}|{sql_fold('n.estado')}",
        "hash_password": "o.hash_password|CASE WHEN applies THEN new_hash ELSE o.hash_password END",
        "salt": "o.salt|CASE WHEN applies THEN new_salt ELSE o.salt END",
        "ultimo_cambio": "o.ultimo_cambio|CASE WHEN applies THEN TIMESTAMP '2025-10-22 12:00:00' ELSE o.ultimo_cambio END",
        "requiere_reset": "o.requiere_reset|CASE WHEN applies THEN false ELSE o.requiere_reset END",
    }
)
ACCOUNT_CHANGE_FEED_SQL = f"""{_NIGHTLY},
changes AS (
  SELECT 'usuario' AS table_name, o.id_usuario AS row_id, o.id_usuario AS usuario_id,
         o.id_usuario IN (SELECT id_usuario FROM bajas) AS gone, {_CHANGED_USER} AS changed
  FROM (SELECT DISTINCT * FROM usuario) o JOIN owners n ON n.id_usuario = o.id_usuario
  UNION ALL
  SELECT 'credencial_acceso', o.id_credencial, o.usuario_id, n.id_credencial IS NULL,
         CASE WHEN n.id_credencial IS NULL THEN [] ELSE {_CHANGED_CREDENTIAL} END
  FROM credencial_acceso o LEFT JOIN judged n ON n.id_credencial = o.id_credencial)
SELECT table_name, row_id, usuario_id, CASE WHEN gone THEN 'delete' ELSE 'update' END AS operation,
       CASE WHEN gone THEN [] ELSE changed END AS changed_columns
FROM changes WHERE gone OR len(changed) > 0
"""


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of every state, flag and password request in the nightly update."""
    users, creds, states = (_t(spark, folder, name) for name in (USUARIO.name, CREDENCIAL.name, "solicitud_estado"))
    transitions = stage(updates.state_transitions(states, users), "state-transitions")
    _, users, creds = updates.apply_state_transitions(users, creds, transitions)
    return updates.request_outcomes(
        users, creds, states, _t(spark, folder, "solicitud_activo"), _t(spark, folder, "solicitud_password"), _t(spark, folder, "intentos")
    )


REQUEST_OUTCOMES_SQL = f"""
WITH {_STATE_TRANSITIONS},
users AS (SELECT s.id_usuario, coalesce({sql_fold('coalesce(t.estado, s.estado)')} = 'inactivo', false) AS inactive
          FROM stored s LEFT JOIN t USING (id_usuario)),
owned AS (SELECT c.usuario_id AS id_usuario, bool_and(coalesce({sql_fold('c.estado')} = 'activo' AND NOT coalesce(t.deact, false), false)) AS active
          FROM credencial_acceso c LEFT JOIN t ON t.id_usuario = c.usuario_id GROUP BY 1),
exhausted AS (
  SELECT request_id FROM intentos WHERE failed AND attempt BETWEEN 1 AND 3 GROUP BY request_id HAVING count(DISTINCT attempt) = 3),
requests AS (
  SELECT 'estado' AS kind, seq, id_usuario, coalesce({sql_fold('estado')}, '') NOT IN ('activo', 'inactivo') AS invalid FROM solicitud_estado
  UNION SELECT 'activo', seq, id_usuario, activo IS NULL FROM solicitud_activo
  UNION SELECT 'password', seq, usuario_id, false FROM solicitud_password),
judged AS (
  SELECT kind, seq, r.id_usuario,
         CASE WHEN invalid OR (kind = 'password' AND o.active AND u.inactive) THEN 'rejected'
              WHEN u.id_usuario IS NULL OR (kind = 'password' AND o.id_usuario IS NULL) THEN 'unknown'
              WHEN kind = 'activo' AND seq IN (SELECT request_id FROM exhausted) THEN 'exhausted' END AS problem
  FROM requests r LEFT JOIN users u ON u.id_usuario = r.id_usuario LEFT JOIN owned o ON o.id_usuario = r.id_usuario)
SELECT kind, seq, id_usuario,
       coalesce(problem, CASE WHEN seq < max(seq) FILTER (problem IS NULL) OVER (PARTITION BY kind, id_usuario)
                              THEN 'superseded' ELSE 'applied' END) AS outcome
FROM judged
"""
