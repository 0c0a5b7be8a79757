"""Reports over the stored account tables.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a lazy DataFrame. Parameters
default to the standard report settings. The ``*_SQL`` constants state
the same result in plain SQL over views named like the tables; the test suite
runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions import expressions as ex
from acctlake.functions.collation import ci, group_spellings, is_state, sql_fold
from acctlake.operators import aggregates as agg
from acctlake.operators import joins, lookups
from acctlake.schema import STATE_ACTIVE
from acctlake.session import scratch_dir
from acctlake.sources.tables import read_input, table_path

# Default report settings: login window, state-count day and threshold, lookups.
LOGIN_RANGE = (dt.datetime(2025, 5, 15, 4, 24, 0), dt.datetime(2025, 5, 15, 6, 25, 0))
STATE_DAY = (dt.datetime(2025, 5, 20, 0, 0, 0), dt.datetime(2025, 5, 20, 23, 59, 59))
STATE_THRESHOLD = 273
RETRY_PROCEDURE = "p_actualizar_estado_activo_usuario"
SURNAME = "castro"
LOOKUP_USER = 1
LOOKUP_IDS = (1, 2)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows of usuario, credencial_acceso and log_errores, repeated rows included."""
    return agg.row_counts(
        usuario=_t(spark, folder, "usuario"),
        credencial_acceso=_t(spark, folder, "credencial_acceso"),
        log_errores=_t(spark, folder, "log_errores"),
    )


ROW_COUNTS_SQL = """
SELECT 'usuario' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM usuario
UNION ALL SELECT 'credencial_acceso', CAST(count(*) AS BIGINT) FROM credencial_acceso
UNION ALL SELECT 'log_errores', CAST(count(*) AS BIGINT) FROM log_errores
"""


def domain_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user states, credential states and active flags (states compared ignoring case and accents)."""
    return agg.domain_values(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


DOMAIN_VALUES_SQL = f"""
SELECT 'usuario.estado' AS column_name, min(estado) AS value FROM usuario GROUP BY {sql_fold('estado')}
UNION ALL
SELECT 'credencial_acceso.estado', min(estado) FROM credencial_acceso GROUP BY {sql_fold('estado')}
UNION ALL
SELECT DISTINCT 'usuario.activo', CAST(activo AS VARCHAR) FROM usuario
"""


def blank_name_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored user rows whose first or last name is NULL or empty."""
    return agg.blank_name_count(_t(spark, folder, "usuario"))


BLANK_NAME_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS usuarios_sin_nombre_o_apellido FROM usuario
WHERE nombre IS NULL OR nombre = '' OR apellido IS NULL OR apellido = ''
"""


def logins_by_state(
    spark: SparkSession,
    folder: str,
    lo: dt.datetime = STATE_DAY[0],
    hi: dt.datetime = STATE_DAY[1],
    more_than: int = STATE_THRESHOLD,
) -> DataFrame:
    """Credentials per state with a last login in [lo, hi] (UTC), states above the threshold."""
    return agg.logins_by_state(_t(spark, folder, "credencial_acceso"), lo, hi, more_than)


LOGINS_BY_STATE_SQL = f"""
SELECT min(estado) AS estado, CAST(count(*) AS BIGINT) AS total FROM credencial_acceso
WHERE ultima_sesion BETWEEN TIMESTAMPTZ '2025-05-20 00:00:00+00' AND TIMESTAMPTZ '2025-05-20 23:59:59+00'
GROUP BY {sql_fold('estado')}
HAVING count(estado) > 273
"""


def recent_errors(spark: SparkSession, folder: str, procedure: str = RETRY_PROCEDURE, k: int = 5) -> DataFrame:
    """The k newest error-log rows of one procedure."""
    return lookups.recent_errors(_t(spark, folder, "log_errores"), procedure, k)


RECENT_ERRORS_SQL = f"""
SELECT * FROM log_errores
WHERE {sql_fold('procedimiento')} = '{RETRY_PROCEDURE}'
ORDER BY id_log DESC LIMIT 5
"""


def string_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenation, case mapping, slicing and SHA-256 digests per user."""
    return ex.string_functions(_t(spark, folder, "usuario"))


STRING_FUNCTIONS_SQL = """
WITH u AS (SELECT DISTINCT id_usuario, nombre, apellido, username, email FROM usuario)
SELECT id_usuario,
       nombre || ' ' || apellido AS nombre_completo,
       lower(username) AS username_lower,
       upper(replace(username, 'ß', 'ss')) AS username_upper,
       substring(email, 1, 5) AS email_inicio,
       upper(sha256('pw:' || CAST(id_usuario AS VARCHAR))) AS digest
FROM u
"""


def date_functions(spark: SparkSession, folder: str, as_of: dt.datetime = ex.DEFAULT_AS_OF) -> DataFrame:
    """Login day, seconds of day, date plus time, day arithmetic and day differences per credential."""
    return ex.date_functions(_t(spark, folder, "credencial_acceso"), as_of)


DATE_FUNCTIONS_SQL = """
WITH c AS (
  SELECT id_credencial, ultimo_cambio,
         CAST(make_timestamp(epoch_us(ultima_sesion)) AS DATE) AS login_dia,
         CAST(((CAST(epoch(ultima_sesion) AS BIGINT) % 86400) + 86400) % 86400 AS INTEGER) AS login_segundos
  FROM credencial_acceso
)
SELECT id_credencial, login_dia, login_segundos,
       CAST(login_dia AS TIMESTAMP) + to_seconds(login_segundos) AS login_rearmado,
       ultimo_cambio - INTERVAL 30 DAY AS cambio_menos_30,
       CAST(floor((epoch(TIMESTAMP '2025-10-22 12:00:00') - epoch(ultimo_cambio)) / 86400) AS INTEGER) AS dias_desde_cambio
FROM c
"""


def numeric_and_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Remainders, the cyclic name index, first-match rules and three-valued tests per user."""
    return ex.numeric_and_conditional(_t(spark, folder, "usuario"))


NUMERIC_AND_CONDITIONAL_SQL = f"""
WITH u AS (SELECT DISTINCT id_usuario, apellido, activo, estado FROM usuario)
SELECT id_usuario,
       id_usuario % 5 AS resto_5,
       id_usuario % 7 AS resto_7,
       (id_usuario - 1) % 20 + 1 AS indice_nombre,
       CASE WHEN id_usuario % 7 = 0 THEN 'INACTIVO' ELSE 'ACTIVO' END AS estado_por_regla,
       id_usuario % 5 = 0 AS inactivo_por_regla,
       apellido IS NULL AS sin_apellido,
       activo AND {sql_fold('estado')} = 'activo' AS activo_y_activo
FROM u
"""


def logins_by_day_and_state(spark: SparkSession, folder: str) -> DataFrame:
    """Last logins per UTC day and credential state over the whole table."""
    return agg.logins_by_day_and_state(_t(spark, folder, "credencial_acceso"))


LOGINS_BY_DAY_AND_STATE_SQL = f"""
SELECT CAST(make_timestamp(epoch_us(ultima_sesion)) AS DATE) AS dia, min(estado) AS estado,
       CAST(count(*) AS BIGINT) AS total
FROM credencial_acceso WHERE ultima_sesion IS NOT NULL
GROUP BY 1, {sql_fold('estado')}
"""


def surname_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users per surname, surnames compared ignoring case and accents."""
    return agg.surname_frequencies(_t(spark, folder, "usuario"))


SURNAME_FREQUENCIES_SQL = f"""
SELECT min(apellido) AS apellido, CAST(count(DISTINCT id_usuario) AS BIGINT) AS usuarios
FROM usuario GROUP BY {sql_fold('apellido')}
"""


def approx_distinct_usernames(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of collated distinct usernames, and the exact row count."""
    return agg.approx_distinct_usernames(_t(spark, folder, "usuario"), rsd)


def user_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Users joined to their credentials, state and soft-delete columns kept apart."""
    return joins.user_credentials(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


USER_CREDENTIALS_SQL = """
WITH u AS (SELECT DISTINCT * FROM usuario)
SELECT u.id_usuario, u.eliminado AS eliminado_usuario, u.username, u.nombre, u.apellido, u.email,
       u.fecha_registro, u.activo, u.estado AS estado_usuario, c.id_credencial,
       c.eliminado AS eliminado_credencial, c.usuario_id, c.estado AS estado_credencial, c.ultima_sesion,
       c.hash_password, c.salt, c.ultimo_cambio, c.requiere_reset
FROM u JOIN credencial_acceso c ON u.id_usuario = c.usuario_id
"""


def reset_status(spark: SparkSession, folder: str, user_id: int | None = None) -> DataFrame:
    """The reset-status view: every user-credential pair with its reset flag, optionally for one user."""
    return joins.reset_status(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), user_id)


RESET_STATUS_SQL = """
WITH u AS (SELECT DISTINCT id_usuario, nombre, apellido, email FROM usuario)
SELECT u.id_usuario, u.nombre, u.apellido, u.email, c.requiere_reset
FROM u JOIN credencial_acceso c ON u.id_usuario = c.usuario_id
"""


def logins_between(
    spark: SparkSession, folder: str, lo: dt.datetime = LOGIN_RANGE[0], hi: dt.datetime = LOGIN_RANGE[1]
) -> DataFrame:
    """Names and last-login times for logins in [lo, hi] (UTC)."""
    return joins.logins_between(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), lo, hi)


LOGINS_BETWEEN_SQL = """
WITH u AS (SELECT DISTINCT id_usuario, nombre, apellido FROM usuario)
SELECT c.id_credencial, u.nombre, u.apellido, c.ultima_sesion
FROM u JOIN credencial_acceso c ON u.id_usuario = c.usuario_id
WHERE c.ultima_sesion BETWEEN TIMESTAMPTZ '2025-05-15 04:24:00+00' AND TIMESTAMPTZ '2025-05-15 06:25:00+00'
"""


def users_without_credential(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored users that no credential names as owner."""
    return joins.users_without_credential(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


USERS_WITHOUT_CREDENTIAL_SQL = """
SELECT DISTINCT id_usuario FROM usuario u
WHERE NOT EXISTS (SELECT 1 FROM credencial_acceso c WHERE c.usuario_id = u.id_usuario)
"""


def orphan_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials whose owner id matches no stored user."""
    return joins.orphan_credentials(_t(spark, folder, "credencial_acceso"), _t(spark, folder, "usuario"))


ORPHAN_CREDENTIALS_SQL = """
SELECT id_credencial, usuario_id FROM credencial_acceso c
WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE u.id_usuario = c.usuario_id)
"""


def users_requiring_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Every user-credential pair of users with a credential flagged for reset."""
    return joins.users_requiring_reset(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


_RESET_PAIRS = """
WITH u AS (SELECT DISTINCT id_usuario, username, email FROM usuario)
SELECT u.id_usuario, c.id_credencial, u.username, u.email, c.requiere_reset, c.ultimo_cambio
FROM u JOIN credencial_acceso c ON u.id_usuario = c.usuario_id
"""
USERS_REQUIRING_RESET_SQL = (
    _RESET_PAIRS + "WHERE u.id_usuario IN (SELECT usuario_id FROM credencial_acceso WHERE requiere_reset)\n"
)


def users_if_any_reset(spark: SparkSession, folder: str) -> DataFrame:
    """The reset query as literally written: all pairs when any credential is flagged, else none."""
    return joins.users_if_any_reset(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


USERS_IF_ANY_RESET_SQL = _RESET_PAIRS + "WHERE EXISTS (SELECT 1 FROM credencial_acceso WHERE requiere_reset)\n"


def with_user_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each credential with its owner's stored state (NULL without an owner)."""
    return joins.with_user_state(_t(spark, folder, "credencial_acceso"), _t(spark, folder, "usuario"))


WITH_USER_STATE_SQL = """
SELECT c.id_credencial, c.usuario_id, c.estado AS estado_credencial, u.estado AS estado_usuario
FROM credencial_acceso c LEFT JOIN (SELECT DISTINCT id_usuario, estado FROM usuario) u
  ON u.id_usuario = c.usuario_id
"""


def latest_password_changes(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k newest password changes with the user's name."""
    return lookups.latest_password_changes(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), k)


LATEST_PASSWORD_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT id_usuario, nombre, apellido FROM usuario)
SELECT u.id_usuario, c.id_credencial, u.nombre, u.apellido, c.ultimo_cambio
FROM u JOIN credencial_acceso c ON u.id_usuario = c.usuario_id
ORDER BY c.ultimo_cambio DESC NULLS LAST, u.id_usuario, c.id_credencial
LIMIT 10
"""


def credential_by_user(spark: SparkSession, folder: str, user_id: int = LOOKUP_USER) -> DataFrame:
    """Every stored credential of one user id."""
    return lookups.credential_by_user(_t(spark, folder, "credencial_acceso"), user_id)


CREDENTIAL_BY_USER_SQL = f"SELECT * FROM credencial_acceso WHERE usuario_id = {LOOKUP_USER}"


def users_by_ids(spark: SparkSession, folder: str, ids: tuple[int, ...] = LOOKUP_IDS) -> DataFrame:
    """Stored user rows whose id is in the list, repeated rows included."""
    return lookups.users_by_ids(_t(spark, folder, "usuario"), list(ids))


USERS_BY_IDS_SQL = f"SELECT * FROM usuario WHERE id_usuario IN ({', '.join(str(i) for i in LOOKUP_IDS)})"


def blank_name_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users missing a first or last name."""
    return lookups.blank_name_users(_t(spark, folder, "usuario"))


BLANK_NAME_USERS_SQL = """
SELECT DISTINCT id_usuario, nombre, apellido FROM usuario
WHERE nombre IS NULL OR nombre = '' OR apellido IS NULL OR apellido = ''
"""


def find_by_surname(spark: SparkSession, folder: str, surname: str = SURNAME) -> DataFrame:
    """Stored user rows whose surname equals ``surname`` ignoring case and accents."""
    return lookups.find_by_surname(_t(spark, folder, "usuario"), surname)


FIND_BY_SURNAME_SQL = f"SELECT * FROM usuario WHERE {sql_fold('apellido')} = '{SURNAME}'"


def public_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The public user view, also published to ``out`` as a table holding only its columns."""
    view = lookups.public_users(_t(spark, folder, "usuario"))
    return _publish(spark, view, out, "v_usuarios_publico")


PUBLIC_USERS_SQL = "SELECT id_usuario, username, nombre, apellido, email, activo FROM usuario"


def safe_credentials(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The non-sensitive credential view, also published to ``out`` as a table."""
    view = lookups.safe_credentials(_t(spark, folder, "credencial_acceso"))
    return _publish(spark, view, out, "v_credenciales_no_sensible")


SAFE_CREDENTIALS_SQL = "SELECT usuario_id, estado, ultima_sesion, ultimo_cambio, requiere_reset FROM credencial_acceso"


def _publish(spark: SparkSession, view: DataFrame, out: str | None, name: str) -> DataFrame:
    """Register the view for SQL users and write it as a table consumers can read (holding only its columns)."""
    view.createOrReplaceTempView(name)
    out = out or scratch_dir(spark, name)
    path = table_path(out, name)
    view.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def consistency_report(spark: SparkSession, folder: str) -> DataFrame:
    """The checks after a load: counts, orphans, domain sizes and users without a name."""
    return consistency_of(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"))


def consistency_of(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Consistency checks over given user and credential frames, one row per check."""

    def n_groups(df: DataFrame, col: str) -> DataFrame:
        spellings = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        return spellings.groupBy(ci(col)).agg(F.count(F.lit(1))).agg(F.count(F.lit(1)).alias("value"))

    def named(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.col("value").cast("long"))

    parts = [
        named(users.agg(F.count(F.lit(1)).alias("value")), "usuarios"),
        named(creds.agg(F.count(F.lit(1)).alias("value")), "credenciales"),
        named(joins.orphan_credentials(creds, users).agg(F.count(F.lit(1)).alias("value")), "credenciales_huerfanas"),
        named(n_groups(users, "estado"), "estados_usuario"),
        named(n_groups(creds, "estado"), "estados_credencial"),
        named(users.select("activo").distinct().agg(F.count(F.lit(1)).alias("value")), "valores_activo"),
        named(
            agg.blank_name_count(users).select(F.col("usuarios_sin_nombre_o_apellido").alias("value")),
            "usuarios_sin_nombre_o_apellido",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CONSISTENCY_REPORT_SQL = f"""
SELECT 'usuarios' AS check_name, CAST(count(*) AS BIGINT) AS value FROM usuario
UNION ALL SELECT 'credenciales', count(*) FROM credencial_acceso
UNION ALL SELECT 'credenciales_huerfanas', count(*) FROM credencial_acceso c
  WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE u.id_usuario = c.usuario_id)
UNION ALL SELECT 'estados_usuario', count(*) FROM (SELECT DISTINCT {sql_fold('estado')} FROM usuario)
UNION ALL SELECT 'estados_credencial', count(*) FROM (SELECT DISTINCT {sql_fold('estado')} FROM credencial_acceso)
UNION ALL SELECT 'valores_activo', count(*) FROM (SELECT DISTINCT activo FROM usuario)
UNION ALL SELECT 'usuarios_sin_nombre_o_apellido', count(*) FROM usuario
  WHERE nombre IS NULL OR nombre = '' OR apellido IS NULL OR apellido = ''
"""


# ---------------------------------------------------------------- password hygiene

STALE_AFTER_DAYS = 90


def password_age_by_state(spark: SparkSession, folder: str, as_of: dt.datetime = ex.DEFAULT_AS_OF) -> DataFrame:
    """Credentials per state and week of password age (whole weeks since the last change, as of ``as_of``).

    States are grouped ignoring case and accents and shown by their smallest
    spelling; a credential without a last change falls in week NULL. Used to
    plan forced rotations.
    """
    creds = _t(spark, folder, "credencial_acceso")
    weeks = F.floor(ex.whole_days_between(F.col("ultimo_cambio"), ex.as_of_literal(as_of)) / 7).cast("int")
    spellings = creds.groupBy("estado", weeks.alias("semana")).agg(F.count(F.lit(1)).alias("credenciales"))
    merged = group_spellings(spellings, ["semana"], "estado", ["credenciales"])
    return merged.select("estado", "semana", F.col("credenciales").cast("long"))


PASSWORD_AGE_BY_STATE_SQL = f"""
SELECT min(estado) AS estado,
       CAST(floor(floor((epoch(TIMESTAMP '2025-10-22 12:00:00') - epoch(ultimo_cambio)) / 86400) / 7) AS INTEGER) AS semana,
       CAST(count(*) AS BIGINT) AS credenciales
FROM credencial_acceso GROUP BY {sql_fold('estado')}, 2
"""


def stale_active_credentials(
    spark: SparkSession, folder: str, as_of: dt.datetime = ex.DEFAULT_AS_OF, days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """ACTIVO credentials of stored users with no login in the last ``days`` days (or none at all).

    Candidates for deactivation review; ``dias_sin_sesion`` is NULL when the
    credential never logged in.
    """
    creds = _t(spark, folder, "credencial_acceso")
    users = _t(spark, folder, "usuario").select(F.col("id_usuario").alias("usuario_id"))
    cutoff = ex.instant_literal(as_of - dt.timedelta(days=days))
    stale = creds.where(
        is_state("estado", STATE_ACTIVE) & (F.col("ultima_sesion").isNull() | (F.col("ultima_sesion") < cutoff))
    )
    idle = F.floor((F.lit(ex.instant_seconds(as_of)) - F.unix_seconds("ultima_sesion")) / ex.SECONDS_PER_DAY)
    return stale.join(users, "usuario_id", "left_semi").select(
        "id_credencial", "usuario_id", "ultima_sesion", idle.cast("int").alias("dias_sin_sesion")
    )


STALE_ACTIVE_CREDENTIALS_SQL = f"""
SELECT id_credencial, usuario_id, ultima_sesion,
       CAST(floor((epoch(TIMESTAMP '2025-10-22 12:00:00') - epoch(ultima_sesion)) / 86400) AS INTEGER) AS dias_sin_sesion
FROM credencial_acceso c
WHERE {sql_fold('estado')} = 'activo'
  AND (ultima_sesion IS NULL OR ultima_sesion < TIMESTAMPTZ '2025-07-24 12:00:00+00')
  AND EXISTS (SELECT 1 FROM usuario u WHERE u.id_usuario = c.usuario_id)
"""
