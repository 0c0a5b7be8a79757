"""Constraint checks, repair and clean-up jobs over the stored users and credentials.

Violation reports share the columns ``(table_name, constraint_name, row_key,
value)``. Jobs that must stop bad data write their violation table and refuse
downstream writes when it is not empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import sql_fold
from acctlake.operators import constraints as cons
from acctlake.operators import rules
from acctlake.operators.duplicates import duplicate_account_groups as account_groups
from acctlake.operators.duplicates import merge_accounts
from acctlake.schema import CREDENCIAL, USUARIO
from acctlake.session import scratch_dir, stage
from acctlake.sources.tables import aside_of, publish, read_input, read_own, table_path, write_table


def _pair(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, folder, "usuario"), read_input(spark, folder, "credencial_acceso")


def _both(check, users: DataFrame, creds: DataFrame) -> DataFrame:
    return check(users, USUARIO).unionByName(check(creds, CREDENCIAL))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows holding NULL in a NOT NULL column."""
    return _both(cons.null_violations, *_pair(spark, folder))


def length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values longer than their character limit."""
    return _both(cons.length_violations, *_pair(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Primary key values that are NULL or held by more than one stored row."""
    return _both(cons.primary_key_violations, *_pair(spark, folder))


def unique_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows sharing a unique value (ignoring case and accents) with a row of another key."""
    return _both(cons.unique_violations, *_pair(spark, folder))


def check_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored states outside ACTIVO and INACTIVO."""
    return _both(cons.check_violations, *_pair(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials whose owner id names no stored user."""
    users, creds = _pair(spark, folder)
    return cons.foreign_key_violations(creds, users, CREDENCIAL)


def validate_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every constraint check in one violation table, written to ``out``.

    The written table is returned, so callers that go on to write data can
    pass it to :func:`acctlake.operators.constraints.require_valid`.
    """
    users, creds = _pair(spark, folder)
    out = out or scratch_dir(spark, "validate_accounts")
    path = table_path(out, "violaciones")
    cons.validate_accounts(users, creds).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def validated_write(df: DataFrame, violations: DataFrame, path: str, spec, mode: str = "create") -> None:
    """Write ``df`` only when ``violations`` is empty."""
    cons.require_valid(violations, f"write of {spec.name}")
    write_table(df, path, spec, mode)


def illegal_activations(spark: SparkSession, folder: str) -> DataFrame:
    """ACTIVO credentials of INACTIVO users."""
    users, creds = _pair(spark, folder)
    return rules.illegal_activations(creds, users)


def coerce_credential_state(spark: SparkSession, folder: str) -> DataFrame:
    """The stored credentials as rows to insert, after the insert rule corrects their state."""
    users, creds = _pair(spark, folder)
    return rules.coerce_credential_state(creds.select("id_credencial", "usuario_id", "estado"), users).select(
        "id_credencial", "usuario_id", "estado"
    )


def repair_credential_states(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set ACTIVO credentials of INACTIVO users to INACTIVO and write the repaired table."""
    users, creds = _pair(spark, folder)
    out = out or scratch_dir(spark, "repair_credential_states")
    path = table_path(out, CREDENCIAL.name)
    write_table(rules.repair_credential_states(creds, users), path, CREDENCIAL, "create")
    return read_own(spark, out, CREDENCIAL)


def dedupe_usuario(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drop exact repeated user rows, keeping one per id, and write the result."""
    users = read_input(spark, folder, "usuario")
    out = out or scratch_dir(spark, "dedupe_usuario")
    write_table(cons.distinct_rows(users, USUARIO), table_path(out, USUARIO.name), USUARIO, "create")
    return read_own(spark, out, USUARIO)


def quarantine_invalid_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Split distinct users into a clean table and a quarantine table with the broken constraints."""
    users = read_input(spark, folder, "usuario")
    out = out or scratch_dir(spark, "quarantine_invalid_users")
    checked_path = f"{out.rstrip('/')}/_checked"
    cons.quarantine_invalid_users(users).write.mode("errorifexists").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    write_table(checked.where(~F.col("quarantined")).select(*USUARIO.names), table_path(out, USUARIO.name), USUARIO, "create")
    checked.where("quarantined").select(*USUARIO.names, "violations").write.mode("errorifexists").parquet(
        table_path(out, "usuario_cuarentena")
    )
    return checked.select("id_usuario", "violations", "quarantined")


def duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Users that are one account under several spellings of username or email, with the id to keep."""
    return account_groups(read_input(spark, folder, "usuario"))


def rebuild_valid_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish tables that meet every constraint and the state rule, and set the other rows aside with reasons.

    The tables are written next to ``out`` and appear there together, only
    after all constraint checks found nothing in them. Returns each kept user
    with its kept credential.
    """
    out = out or scratch_dir(spark, "rebuild_valid_accounts")
    aside = aside_of(out)
    users, creds = _pair(spark, folder)
    checked_path = f"{aside}/_checked"
    cons.quarantine_invalid_users(users).write.parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    kept_users = checked.where(~F.col("quarantined")).select(*USUARIO.names)
    write_table(kept_users, table_path(aside, USUARIO.name), USUARIO, "create")
    checked.where("quarantined").select(*USUARIO.names, "violations").write.parquet(table_path(aside, "usuario_cuarentena"))

    kept_users = read_own(spark, aside, USUARIO)
    judged_path = f"{aside}/_judged"
    cons.judge_credentials(creds, kept_users).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    kept_creds = rules.repair_credential_states(judged.where(F.size("violations") == 0).drop("violations"), kept_users)
    write_table(kept_creds, table_path(aside, CREDENCIAL.name), CREDENCIAL, "create")
    judged.where(F.size("violations") > 0).write.parquet(table_path(aside, "credencial_cuarentena"))

    kept_creds = read_own(spark, aside, CREDENCIAL)
    cons.require_valid(cons.validate_accounts(kept_users, kept_creds), "publishing the rebuilt accounts")
    publish(spark, aside, out)
    kept_users, kept_creds = read_own(spark, out, USUARIO), read_own(spark, out, CREDENCIAL)
    return kept_users.select("id_usuario").join(
        kept_creds.select(F.col("usuario_id").alias("id_usuario"), "id_credencial", F.col("estado").alias("estado_credencial")),
        "id_usuario",
        "left",
    )


# Reference SQL. Exact repeated stored rows count once; strings compare folded.
_U = "(SELECT DISTINCT * FROM usuario)"
_C = "(SELECT DISTINCT * FROM credencial_acceso)"


def _null_sql(table: str, source: str, key: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'not_null_{c}' AS constraint_name, {key} AS row_key, "
        f"CAST(NULL AS VARCHAR) AS value FROM {source} WHERE {c} IS NULL"
        for c in cols
    )


def _length_sql(table: str, source: str, key: str, limits: dict[str, int]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, 'length_{c}' AS constraint_name, {key} AS row_key, "
        f"CAST({c} AS VARCHAR) AS value FROM {source} WHERE length({c}) > {n}"
        for c, n in limits.items()
    )


def _check_sql(table: str, source: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, 'check_estado' AS constraint_name, {key} AS row_key, estado AS value "
        f"FROM {source} WHERE estado IS NOT NULL AND {sql_fold('estado')} NOT IN ('activo', 'inactivo')"
    )


def _unique_sql(table: str, source: str, key: str, col: str, folded: bool) -> str:
    k = sql_fold(col) if folded else col
    return (
        f"SELECT '{table}' AS table_name, 'unique_{col}' AS constraint_name, {key} AS row_key, "
        f"CAST({col} AS VARCHAR) AS value FROM {source} t WHERE {col} IS NOT NULL AND {k} IN "
        f"(SELECT {k} FROM {source} s WHERE {col} IS NOT NULL GROUP BY 1 HAVING count(DISTINCT {key}) > 1)"
    )


def _pk_sql(table: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, {key} AS row_key, CAST(count(*) AS BIGINT) AS rows FROM {table} "
        f"GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"
    )


NULL_VIOLATIONS_SQL = (
    _null_sql("usuario", _U, "id_usuario", USUARIO.not_null)
    + "\nUNION ALL "
    + _null_sql("credencial_acceso", _C, "id_credencial", CREDENCIAL.not_null)
)
LENGTH_VIOLATIONS_SQL = (
    _length_sql("usuario", _U, "id_usuario", USUARIO.limits)
    + "\nUNION ALL "
    + _length_sql("credencial_acceso", _C, "id_credencial", CREDENCIAL.limits)
)
CHECK_VIOLATIONS_SQL = (
    _check_sql("usuario", _U, "id_usuario") + "\nUNION ALL " + _check_sql("credencial_acceso", _C, "id_credencial")
)
UNIQUE_VIOLATIONS_SQL = "\nUNION ALL ".join(
    [
        _unique_sql("usuario", _U, "id_usuario", "username", True),
        _unique_sql("usuario", _U, "id_usuario", "email", True),
        _unique_sql("credencial_acceso", _C, "id_credencial", "usuario_id", False),
    ]
)
PRIMARY_KEY_VIOLATIONS_SQL = _pk_sql("usuario", "id_usuario") + "\nUNION ALL " + _pk_sql(
    "credencial_acceso", "id_credencial"
)
FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'credencial_acceso' AS table_name, 'foreign_usuario_id' AS constraint_name, id_credencial AS row_key,
       CAST(usuario_id AS VARCHAR) AS value
FROM credencial_acceso c
WHERE usuario_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM usuario u WHERE u.id_usuario = c.usuario_id)
"""
VALIDATE_ACCOUNTS_SQL = "\nUNION ALL ".join(
    [
        NULL_VIOLATIONS_SQL,
        LENGTH_VIOLATIONS_SQL,
        UNIQUE_VIOLATIONS_SQL,
        CHECK_VIOLATIONS_SQL,
        FOREIGN_KEY_VIOLATIONS_SQL,
        "SELECT table_name, 'primary_key' AS constraint_name, row_key, CAST(rows AS VARCHAR) AS value FROM ("
        + PRIMARY_KEY_VIOLATIONS_SQL
        + ")",
    ]
)

_INACTIVE_USERS = f"(SELECT id_usuario FROM usuario WHERE {sql_fold('estado')} = 'inactivo')"
ILLEGAL_ACTIVATIONS_SQL = f"""
SELECT id_credencial, usuario_id FROM credencial_acceso
WHERE {sql_fold('estado')} = 'activo' AND usuario_id IN {_INACTIVE_USERS}
"""
_COERCED = f"""CASE WHEN {sql_fold('estado')} = 'activo' AND usuario_id IN {_INACTIVE_USERS}
            THEN 'INACTIVO' ELSE estado END"""
COERCE_CREDENTIAL_STATE_SQL = f"SELECT id_credencial, usuario_id, {_COERCED} AS estado FROM credencial_acceso"
REPAIR_CREDENTIAL_STATES_SQL = f"""
SELECT id_credencial, eliminado, usuario_id, {_COERCED} AS estado, ultima_sesion, hash_password, salt,
       ultimo_cambio, requiere_reset
FROM credencial_acceso
"""
DEDUPE_USUARIO_SQL = "SELECT DISTINCT * FROM usuario"


def _shared_sql(col: str) -> str:
    return (
        f"{sql_fold(col)} IN (SELECT {sql_fold(col)} FROM u WHERE {col} IS NOT NULL "
        f"GROUP BY 1 HAVING count(DISTINCT id_usuario) > 1)"
    )


_QUARANTINE_FLAGS = [
    ("not_null_apellido", "apellido IS NULL"),
    ("not_null_estado", "estado IS NULL"),
    ("blank_nombre", "nombre = ''"),
    ("blank_apellido", "apellido = ''"),
    ("length_username", "length(username) > 60"),
    ("length_nombre", "length(nombre) > 100"),
    ("length_apellido", "length(apellido) > 100"),
    ("length_email", "length(email) > 120"),
    ("length_estado", "length(estado) > 15"),
    ("check_estado", f"estado IS NOT NULL AND {sql_fold('estado')} NOT IN ('activo', 'inactivo')"),
    ("unique_username", "username IS NOT NULL AND " + _shared_sql("username")),
    ("unique_email", "email IS NOT NULL AND " + _shared_sql("email")),
]
QUARANTINE_INVALID_USERS_SQL = (
    "WITH u AS (SELECT DISTINCT * FROM usuario), f AS (SELECT id_usuario, list_sort(list_filter(["
    + ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _QUARANTINE_FLAGS)
    + "], lambda x: x IS NOT NULL)) AS violations FROM u)\n"
    + "SELECT id_usuario, violations, len(violations) > 0 AS quarantined FROM f"
)

REBUILD_VALID_ACCOUNTS_SQL = f"""
WITH kept AS (
  SELECT id_usuario, estado FROM (SELECT DISTINCT id_usuario, estado FROM usuario)
  WHERE id_usuario IN (SELECT id_usuario FROM ({QUARANTINE_INVALID_USERS_SQL}) WHERE NOT quarantined)),
c AS (
  SELECT usuario_id, min(id_credencial) AS id_credencial, arg_min(estado, id_credencial) AS estado FROM credencial_acceso
  WHERE {sql_fold('estado')} IN ('activo', 'inactivo') AND length(estado) <= 15 AND length(hash_password) <= 255
    AND (salt IS NULL OR length(salt) <= 64)
  GROUP BY usuario_id)
SELECT k.id_usuario, c.id_credencial,
       CASE WHEN {sql_fold('c.estado')} = 'activo' AND {sql_fold('k.estado')} = 'inactivo' THEN 'INACTIVO' ELSE c.estado END
         AS estado_credencial
FROM kept k LEFT JOIN c ON c.usuario_id = k.id_usuario
"""


def _least_equal_sql(col: str) -> str:
    return f"SELECT id_usuario, min(id_usuario) OVER (PARTITION BY {sql_fold(col)}) AS least FROM u WHERE {col} IS NOT NULL"


DUPLICATE_ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE u AS (SELECT DISTINCT id_usuario, username, email FROM usuario),
tied AS (SELECT * FROM ({_least_equal_sql('username')} UNION {_least_equal_sql('email')}) WHERE id_usuario <> least),
links AS (SELECT id_usuario AS a, least AS b FROM tied UNION SELECT least, id_usuario FROM tied),
reach AS (SELECT a AS id_usuario, a AS other FROM links UNION SELECT r.id_usuario, l.b FROM reach r JOIN links l ON l.a = r.other)
SELECT id_usuario, min(other) AS keep_id, count(*) AS usuarios FROM reach GROUP BY id_usuario
"""


def merge_duplicate_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge users that are one account under several spellings, each with one credential, and publish the result.

    Users, credentials and ``usuario_fusionado``, which maps each removed user to
    the one that stays, appear in ``out`` together. Returns each remaining user
    with the number of users and credentials that its group had.
    """
    out = out or scratch_dir(spark, "merge_duplicate_accounts")
    aside = aside_of(out)
    users, creds = _pair(spark, folder)
    groups = stage(account_groups(users), "account-groups")
    kept_users, kept_creds = merge_accounts(users, creds, groups)
    write_table(kept_users, table_path(aside, USUARIO.name), USUARIO, "create")
    kept_creds = rules.repair_credential_states(kept_creds, read_own(spark, aside, USUARIO))
    write_table(kept_creds, table_path(aside, CREDENCIAL.name), CREDENCIAL, "create")
    groups.where(F.col("id_usuario") != F.col("keep_id")).select("id_usuario", "keep_id").write.parquet(
        table_path(aside, "usuario_fusionado")
    )
    publish(spark, aside, out)

    sizes = groups.where(F.col("id_usuario") == F.col("keep_id")).select("id_usuario", "usuarios")
    moved = spark.read.parquet(table_path(out, "usuario_fusionado"))
    owner = F.coalesce("keep_id", "usuario_id").alias("id_usuario")
    held = creds.join(moved, creds["usuario_id"] == moved["id_usuario"], "left").groupBy(owner).agg(F.count("*").alias("credenciales"))
    last = read_own(spark, out, CREDENCIAL).select(
        F.col("usuario_id").alias("id_usuario"), "id_credencial", F.col("estado").alias("estado_credencial")
    )
    kept = read_own(spark, out, USUARIO).select("id_usuario")
    return kept.join(sizes, "id_usuario", "left").join(held, "id_usuario", "left").join(last, "id_usuario", "left").select(
        "id_usuario",
        F.coalesce("usuarios", F.lit(1)).cast("long").alias("usuarios"),
        F.coalesce("credenciales", F.lit(0)).cast("long").alias("credenciales"),
        "id_credencial",
        "estado_credencial",
    )


MERGE_DUPLICATE_ACCOUNTS_SQL = f"""
WITH g AS ({DUPLICATE_ACCOUNT_GROUPS_SQL}),
m AS (SELECT u.id_usuario, u.estado, coalesce(g.keep_id, u.id_usuario) AS keep_id
      FROM (SELECT DISTINCT id_usuario, estado FROM usuario) u LEFT JOIN g USING (id_usuario)),
c AS (SELECT m.keep_id, c.id_credencial, c.estado,
             row_number() OVER (PARTITION BY m.keep_id ORDER BY c.id_credencial) AS place
      FROM credencial_acceso c JOIN m ON m.id_usuario = c.usuario_id)
SELECT m.id_usuario, (SELECT count(*) FROM m x WHERE x.keep_id = m.id_usuario) AS usuarios,
       (SELECT count(*) FROM c WHERE c.keep_id = m.id_usuario) AS credenciales, c.id_credencial,
       CASE WHEN {sql_fold('c.estado')} = 'activo' AND {sql_fold('m.estado')} = 'inactivo' THEN 'INACTIVO' ELSE c.estado END
         AS estado_credencial
FROM m LEFT JOIN c ON c.keep_id = m.id_usuario AND c.place = 1 WHERE m.id_usuario = m.keep_id
"""
