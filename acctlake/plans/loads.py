"""Table creation, generation and loads: bulk loads, sign-up batches, layout and table I/O.

A load target is a folder of tables. Loads append to the tables of ``out``;
when ``out`` differs from the source folder, the stored tables are first
copied there (one parallel write), so the source stays untouched. Every
write is validated first, as an action on the exact rows to be written, and
a load whose candidates break a constraint writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, ci_match, fold, sql_fold
from acctlake.functions.expressions import DEFAULT_AS_OF, as_of_literal
from acctlake.operators import constraints as cons
from acctlake.operators.ids import assign_ids, max_id
from acctlake.operators.lookups import latest_password_changes
from acctlake.operators.registration import accept_in_order, add_value_class
from acctlake.operators.rules import coerce_credential_state
from acctlake.plans.reports import consistency_of
from acctlake.schema import ACCOUNT_TABLES, CREDENCIAL, ESTADO, LOG_ERRORES, USUARIO, TableSpec
from acctlake.session import scratch_dir, stage
from acctlake.sources import generate as gen
from acctlake.sources import layout
from acctlake.sources.key_index import KeyIndex
from acctlake.sources.layout import read_back, write_clustered as write_layout
from acctlake.sources.tables import copy_once, empty_table, read_input, read_table, table_exists, table_path, write_table

DEFAULT_USERS = 100000


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_input(spark, folder, name)


def _same(a: str, b: str) -> bool:
    return a.rstrip("/") == b.rstrip("/")


# ---------------------------------------------------------------- defaults and ids


def default_value(spec: TableSpec, col: str, as_of: dt.datetime) -> Column:
    """The declared default of ``col`` as a typed literal (NULL when it has none)."""
    c = spec.column(col)
    value = {"false": F.lit(False), "true": F.lit(True), "now": as_of_literal(as_of)}.get(c.default)
    if value is None:
        value = F.lit(c.default)
    return value.cast(c.spark_type)


def apply_defaults_to(rows: DataFrame, spec: TableSpec, as_of: dt.datetime, unset_when_null: tuple[str, ...] = ()) -> DataFrame:
    """Fill omitted columns with their defaults; columns in ``unset_when_null`` also where NULL.

    An omitted column gets its default (or NULL); a given NULL stays NULL
    unless the batch marks NULL as "not given" for that column. Columns that
    are not part of ``spec`` (such as an input ordinal) are kept.
    """
    out = rows
    for c in spec.columns:
        if c.name not in rows.columns:
            out = out.withColumn(c.name, default_value(spec, c.name, as_of))
        elif c.name in unset_when_null and c.default is not None:
            out = out.withColumn(c.name, F.coalesce(F.col(c.name), default_value(spec, c.name, as_of)))
    return out


SIGNUP_DEFAULTED = ("fecha_registro", "activo", "estado")


def signup_rows(signups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sign-up rows with the column defaults applied; NULL in the defaulted columns means not given."""
    return apply_defaults_to(signups, USUARIO, as_of, SIGNUP_DEFAULTED).select("seq", *[
        c for c in USUARIO.names if c != "id_usuario"
    ])


def apply_defaults(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The sign-up batch with the values it did not give filled by the column defaults."""
    return signup_rows(_t(spark, folder, "alta_usuario"), as_of)


APPLY_DEFAULTS_SQL = """
SELECT seq, false AS eliminado, username, nombre, apellido, email,
       coalesce(fecha_registro, TIMESTAMP '2025-10-22 12:00:00') AS fecha_registro,
       coalesce(activo, true) AS activo, coalesce(estado, 'ACTIVO') AS estado
FROM alta_usuario
"""


def assign_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    """New user ids for the sign-up batch: stored maximum plus the rank of ``seq``."""
    users = _t(spark, folder, "usuario")
    signups = _t(spark, folder, "alta_usuario")
    return assign_ids(signups.select("seq"), max_id(users, "id_usuario"), "id_usuario", "seq").select("seq", "id_usuario")


ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id_usuario), 0) FROM usuario) + row_number() OVER (ORDER BY seq) AS id_usuario
FROM alta_usuario
"""


def users_not_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-up rows whose username is not stored yet (ignoring case and accents)."""
    signups = _t(spark, folder, "alta_usuario").select("seq", "username")
    return gen.not_stored(signups, _t(spark, folder, "usuario")).select("seq", "username")


USERS_NOT_LOADED_SQL = f"""
SELECT seq, username FROM alta_usuario a
WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE {sql_fold('u.username')} = {sql_fold('a.username')})
"""


def signup_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups whose username repeats within the batch, with the ``seq`` that a load would keep.

    ``kept_seq`` is NULL where the username is already stored, as a load skips all of them.
    """
    signups = _t(spark, folder, "alta_usuario").select("seq", "username")
    repeated = cons.shared_values(signups, "seq", "username", collated=True)
    free = gen.not_stored(repeated, _t(spark, folder, "usuario")).withColumn("_k", ci("username"))
    kept = free.join(free.groupBy("_k").agg(F.min("seq").alias("kept_seq")), "_k").select("seq", "kept_seq")
    return repeated.join(kept, "seq", "left").select("seq", "username", "kept_seq")


SIGNUP_DUPLICATES_REPORT_SQL = f"""
WITH a AS (SELECT seq, username, {sql_fold('username')} AS k FROM alta_usuario),
g AS (SELECT k, min(seq) AS first_seq FROM a GROUP BY k HAVING count(*) > 1)
SELECT seq, username, CASE WHEN k NOT IN (SELECT {sql_fold('username')} FROM usuario) THEN first_seq END AS kept_seq
FROM a JOIN g USING (k)
"""


# ---------------------------------------------------------------- generation

_FIRST = "[" + ", ".join(f"'{v}'" for v in gen.FIRST_NAMES) + "]"
_LAST = "[" + ", ".join(f"'{v}'" for v in gen.SURNAMES) + "]"


def _generated_sql(n: int) -> str:
    return f"""(SELECT n, nombre, apellido, lower(nombre) || '.' || lower(apellido) || '.' || CAST(n AS VARCHAR) AS username
  FROM (SELECT range AS n, {_FIRST}[(range - 1) % 20 + 1] AS nombre, {_LAST}[(range - 1) % 20 + 1] AS apellido
        FROM range(1, {n + 1})))"""


_NOT_STORED = f"{sql_fold('g.username')} NOT IN (SELECT {sql_fold('username')} FROM usuario WHERE username IS NOT NULL)"
_GENERATED_COLUMNS = """false AS eliminado, username, nombre, apellido, username || '@example.com' AS email,
       TIMESTAMP '2025-10-22 12:00:00' - to_days(CAST(n % 730 AS INTEGER)) AS fecha_registro,
       n % 5 <> 0 AS activo, CASE WHEN n % 7 = 0 THEN 'INACTIVO' ELSE 'ACTIVO' END AS estado"""


def generate_users(
    spark: SparkSession, folder: str, n: int = DEFAULT_USERS, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Users 1..n as of a time, leaving out usernames already stored."""
    return gen.generate_users(spark, _t(spark, folder, "usuario"), n, as_of)


GENERATE_USERS_SQL = f"""
SELECT n AS id_usuario, {_GENERATED_COLUMNS}
FROM {_generated_sql(DEFAULT_USERS)} g WHERE {_NOT_STORED}
"""


def generate_credentials(spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One derived credential for each stored user lacking one."""
    return gen.generate_credentials(_t(spark, folder, "usuario"), _t(spark, folder, "credencial_acceso"), as_of)


def _credentials_sql(users: str, base: str) -> str:
    return f"""
WITH u AS (SELECT id_usuario AS id, bool_or(coalesce({sql_fold('estado')} = 'inactivo', false)) AS inactive
           FROM {users} GROUP BY id_usuario),
l AS (SELECT * FROM u WHERE id NOT IN (SELECT usuario_id FROM credencial_acceso WHERE usuario_id IS NOT NULL))
SELECT {base} + row_number() OVER (ORDER BY id) AS id_credencial, false AS eliminado, id AS usuario_id,
       CASE WHEN inactive OR id % 5 = 0 THEN 'INACTIVO' ELSE 'ACTIVO' END AS estado,
       to_timestamp(epoch(TIMESTAMP '2025-10-22 00:00:00') - (id % 365) * 86400 + id % 86400) AS ultima_sesion,
       upper(sha256('pw:' || CAST(id AS VARCHAR))) AS hash_password,
       substring(upper(sha256('salt:' || CAST(id AS VARCHAR))), 1, 32) AS salt,
       TIMESTAMP '2025-10-22 12:00:00' - to_days(CAST(id % 180 AS INTEGER)) AS ultimo_cambio,
       id % 20 = 0 AS requiere_reset
FROM l
"""


GENERATE_CREDENTIALS_SQL = _credentials_sql("usuario", "(SELECT coalesce(max(id_credencial), 0) FROM credencial_acceso)")


# ---------------------------------------------------------------- table creation and I/O


def create_tables(spark: SparkSession, out: str) -> None:
    """Replace the four account tables in ``out`` with empty ones; a rerun leaves them the same."""
    for spec in ACCOUNT_TABLES:
        empty_table(spark, spec).write.mode("overwrite").parquet(table_path(out, spec.name))


def create_account_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create the four tables empty in ``out`` and describe their declared columns.

    Tables of the same name in ``out`` are replaced (pass ``folder`` itself to
    recreate a database in place). The description is checked against the
    schemas read back from the new tables, so a table written with other
    columns or types fails here.
    """
    out = out or scratch_dir(spark, "create_account_tables")
    create_tables(spark, out)
    for spec in ACCOUNT_TABLES:
        read_table(spark, table_path(out, spec.name), spec)
    return column_catalog(spark)


def column_catalog(spark: SparkSession) -> DataFrame:
    """One row per declared column of the four account tables."""
    rows = [
        (spec.name, i + 1, c.name, c.data_type, c.nullable, c.max_length, c.default, c.key_role)
        for spec in ACCOUNT_TABLES
        for i, c in enumerate(spec.columns)
    ]
    return spark.createDataFrame(
        rows,
        "table_name string, position int, column_name string, data_type string, nullable boolean, "
        "max_length int, default_value string, key_role string",
    )


def write_state_catalog(spark: SparkSession, out: str) -> None:
    """Write the two-row state catalogue ``estado``."""
    write_table(gen.state_catalog(spark), table_path(out, ESTADO.name), ESTADO, "replace")


def read_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored usuario table with its declared schema; a mismatch fails the read."""
    return read_table(spark, table_path(folder, USUARIO.name), USUARIO)


READ_TABLE_SQL = "SELECT * FROM usuario"


def write_table_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the stored users to a new table (mode create) and read it back."""
    out = out or scratch_dir(spark, "write_table")
    write_table(_t(spark, folder, "usuario"), table_path(out, USUARIO.name), USUARIO, "create")
    return read_table(spark, table_path(out, USUARIO.name), USUARIO)


def write_clustered(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the stored credentials laid out for state and login-time filters; read them back."""
    out = out or scratch_dir(spark, "write_clustered")
    path = table_path(out, "credencial_acceso_ordenada")
    write_layout(_t(spark, folder, "credencial_acceso"), path)
    return read_back(spark, path)


WRITE_CLUSTERED_SQL = "SELECT * FROM credencial_acceso"


def write_credentials_on_curve(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the stored credentials so that state, login-time and owner filters all read less; read them back."""
    out = out or scratch_dir(spark, "write_credentials_on_curve")
    path = table_path(out, "credencial_acceso_en_curva")
    layout.write_on_curve(_t(spark, folder, CREDENCIAL.name), path)
    return read_back(spark, path)


WRITE_CREDENTIALS_ON_CURVE_SQL = "SELECT * FROM credencial_acceso"


def write_clustered_users(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the stored users laid out for surname, active-flag and state lookups; read them back."""
    out = out or scratch_dir(spark, "write_clustered_users")
    path = table_path(out, "usuario_ordenado")
    layout.write_clustered_users(_t(spark, folder, USUARIO.name), path)
    return read_back(spark, path, USUARIO)


WRITE_CLUSTERED_USERS_SQL = "SELECT * FROM usuario"


# ---------------------------------------------------------------- loads


def _target(spark: SparkSession, folder: str, out: str | None, label: str, tables: tuple[TableSpec, ...]) -> str:
    """The folder that receives the load, holding a copy of the stored tables.

    Each copy is written aside and then renamed, so a table is either there in
    full or not at all, and a run that was stopped can be repeated.
    """
    out = out or scratch_dir(spark, label)
    if not _same(out, folder):
        for spec in tables:
            copy_once(_t(spark, folder, spec.name), table_path(out, spec.name), spec)
    return out


def load_candidates(stored_users: DataFrame, spark: SparkSession, n: int, as_of: dt.datetime) -> DataFrame:
    """Generated users 1..n not yet stored, with ids continuing above the stored maximum in n order."""
    rows = gen.not_stored(gen.user_rows(gen.number_series(spark, n), as_of), stored_users)
    ranked = assign_ids(rows.drop("id_usuario"), max_id(stored_users, "id_usuario"), "id_usuario", "n")
    return ranked.select(*USUARIO.names)


def new_row_violations(rows: DataFrame, stored: DataFrame, spec: TableSpec, unique_cols: tuple[str, ...]) -> DataFrame:
    """Violations of rows about to be appended: row checks, key clashes and unique clashes.

    Unique values are compared ignoring case and accents against the other new
    rows and against every stored row.
    """
    key = spec.primary_key
    parts = [cons.row_violations(rows, spec)]
    stored_keys = stored.select(key).where(F.col(key).isNotNull())
    clashing = rows.select(key).join(stored_keys, key, "left_semi")
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(key)
    parts.append(
        clashing.unionByName(repeated).select(
            F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
            F.col(key).cast("long").alias("row_key"), F.lit(None).cast("string").alias("value"),
        )
    )
    for col in unique_cols:
        flagged = clashing_values(rows, stored, key, col)
        parts.append(
            flagged.select(
                F.lit(spec.name).alias("table_name"), F.lit(f"unique_{col}").alias("constraint_name"),
                F.col(key).cast("long").alias("row_key"), F.col(col).cast("string").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clashing_values(rows: DataFrame, stored: DataFrame, key: str, col: str) -> DataFrame:
    """New rows (key, col) whose value equals another new row's or a stored row's, ignoring case and accents.

    Repeats inside the batch use the blocked check of
    :func:`acctlake.operators.constraints.shared_values`. Stored values are
    reduced to distinct spellings and matched to the batch on a plain folded
    key with the exact collated comparison as the join filter, so the stored
    column is never sorted under the collation.
    """
    string = dict(rows.dtypes)[col] == "string"
    within = cons.shared_values(rows, key, col, collated=string)
    keyed = rows.select(key, col).where(F.col(col).isNotNull())
    spellings = stored.select(F.col(col).alias("_sv")).where(F.col("_sv").isNotNull()).distinct()
    if string:
        cond = (fold(col) == fold("_sv")) & ci_match(col, "_sv")
    else:
        cond = F.col(col) == F.col("_sv")
    stored_hits = keyed.join(spellings, cond, "left_semi")
    return within.unionByName(stored_hits).distinct()


def _append_checked(rows_path: str, spark: SparkSession, target: str, spec: TableSpec, stored: DataFrame, unique_cols) -> int:
    """Validate the staged rows against the stored table, then append them; returns the row count."""
    staged = spark.read.parquet(rows_path)
    cons.require_valid(new_row_violations(staged, stored, spec, unique_cols), f"load into {spec.name}")
    count = staged.count()
    if count:
        write_table(staged, table_path(target, spec.name), spec, "append")
    return count


def _stage(df: DataFrame, spark: SparkSession, label: str) -> str:
    """Write ``df`` once to a fresh folder under the checkpoint root, fixing its rows and ids."""
    path = scratch_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return path


def run_bulk_load(spark: SparkSession, target: str, n: int, as_of: dt.datetime) -> tuple[str, int, int]:
    """Append missing generated users, then credentials for every user lacking one, in ``target``.

    Both steps compute what is still missing from the stored tables, so a run
    that stopped before, between or after the two writes resumes to the same
    final tables. Returns the staged user rows and the two appended counts.
    """
    users = _t(spark, target, USUARIO.name)
    users_path = _stage(load_candidates(users, spark, n, as_of), spark, "bulk-users")
    added_users = _append_checked(users_path, spark, target, USUARIO, users, ("username", "email"))

    users = _t(spark, target, USUARIO.name)
    creds = _t(spark, target, CREDENCIAL.name)
    new_creds = coerce_credential_state(gen.generate_credentials(users, creds, as_of), users).select(*CREDENCIAL.names)
    creds_path = _stage(new_creds, spark, "bulk-credentials")
    added_creds = _append_checked(creds_path, spark, target, CREDENCIAL, creds, ("usuario_id",))
    return users_path, added_users, added_creds


def insert_rows(
    spark: SparkSession,
    target: str,
    rows: DataFrame,
    spec: TableSpec,
    as_of: dt.datetime = DEFAULT_AS_OF,
    order_by: str | None = None,
    parents: DataFrame | None = None,
) -> DataFrame:
    """``INSERT`` into table ``spec.name`` of ``target``: defaults, new ids, row rules, checks, append.

    Omitted columns get their defaults; without a primary key column the rows
    get new ids above the stored maximum in ``order_by`` order. Credentials
    pass the insert rule against ``parents`` (the users) and the owner-key
    check. Every check runs on the staged rows before anything is written, and
    one violation refuses the whole batch. Returns the appended rows.
    """
    stored = _t(spark, target, spec.name)
    staged = apply_defaults_to(rows, spec, as_of)
    key = spec.primary_key
    if key not in rows.columns:
        staged = assign_ids(staged.drop(key), max_id(stored, key), key, order_by or rows.columns[0])
    if spec.name == CREDENCIAL.name and parents is not None:
        staged = coerce_credential_state(staged, parents)
    path = _stage(staged.select(*spec.names), spark, f"insert-{spec.name}")
    if spec.name == CREDENCIAL.name and parents is not None:
        cons.require_valid(
            cons.foreign_key_violations(spark.read.parquet(path), parents, CREDENCIAL), f"insert into {spec.name}"
        )
    _append_checked(path, spark, target, spec, stored, spec.unique)
    return spark.read.parquet(path)


def bulk_load_accounts(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    n: int = DEFAULT_USERS,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Generate n users, append those not stored with new ids, then give every user a credential.

    Returns the added users. With ``out`` equal to ``folder`` the tables of
    ``folder`` are appended to in place; a second run adds nothing.
    """
    target = _target(spark, folder, out, "bulk_load_accounts", (USUARIO, CREDENCIAL))
    users_path, _, _ = run_bulk_load(spark, target, n, as_of)
    return read_table(spark, users_path, USUARIO)


BULK_LOAD_ACCOUNTS_SQL = f"""
SELECT (SELECT coalesce(max(id_usuario), 0) FROM usuario) + row_number() OVER (ORDER BY n) AS id_usuario,
       {_GENERATED_COLUMNS}
FROM {_generated_sql(DEFAULT_USERS)} g WHERE {_NOT_STORED}
"""


def resume_bulk_load(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    n: int = DEFAULT_USERS,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Restart a bulk load: append only the users and credentials still missing; rows added per table."""
    target = _target(spark, folder, out, "resume_bulk_load", (USUARIO, CREDENCIAL))
    _, added_users, added_creds = run_bulk_load(spark, target, n, as_of)
    return spark.createDataFrame(
        [(USUARIO.name, added_users), (CREDENCIAL.name, added_creds)], "table_name string, rows_added bigint"
    )


def signup_candidates(stored_users: DataFrame, signups: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sign-ups whose username is not stored, with defaults, new ids and their violation list."""
    fresh = gen.not_stored(signups, stored_users)
    rows = signup_rows(fresh, as_of)
    with_ids = assign_ids(rows, max_id(stored_users, "id_usuario"), "id_usuario", "seq")
    flagged = with_ids
    for col in ("username", "email"):
        clash = clashing_values(with_ids.select("seq", col), stored_users, "seq", col).select(
            "seq", F.lit(True).alias(f"_dup_{col}")
        )
        flagged = flagged.join(clash, "seq", "left")
    limits = USUARIO.limits
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in ("username", "nombre", "apellido", "email")]
    checks += [(f"length_{c}", F.char_length(c) > limits[c]) for c in ("username", "nombre", "apellido", "email")]
    checks += [
        ("check_estado", F.col("estado").isNotNull() & ~cons.in_state_domain("estado")),
        ("unique_username", F.coalesce(F.col("_dup_username"), F.lit(False))),
        ("unique_email", F.coalesce(F.col("_dup_email"), F.lit(False))),
    ]
    return flagged.select(*USUARIO.names, "seq", cons.sorted_names(checks).alias("violations"))


def load_signups(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Load the sign-up batch into the stored users, all candidates or none; the checked candidates."""
    out = out or scratch_dir(spark, "load_signups")
    users = _t(spark, out if table_exists(spark, table_path(out, USUARIO.name)) else folder, USUARIO.name)
    checked_path = _stage(signup_candidates(users, _t(spark, folder, "alta_usuario"), as_of), spark, "signups")
    checked = spark.read.parquet(checked_path)
    if checked.where(F.size("violations") > 0).limit(1).count() == 0:
        target = _target(spark, folder, out, "load_signups", (USUARIO,))
        write_table(checked.select(*USUARIO.names), table_path(target, USUARIO.name), USUARIO, "append")
    return checked


def _shared_with(col: str) -> str:
    return (
        f"(c.{col} IS NOT NULL AND ({sql_fold('c.' + col)} IN (SELECT {sql_fold(col)} FROM c GROUP BY 1 "
        f"HAVING count(DISTINCT seq) > 1) OR {sql_fold('c.' + col)} IN (SELECT {sql_fold(col)} FROM usuario)))"
    )


LOAD_SIGNUPS_SQL = f"""
WITH c AS (
  SELECT (SELECT coalesce(max(id_usuario), 0) FROM usuario) + row_number() OVER (ORDER BY seq) AS id_usuario,
         false AS eliminado, username, nombre, apellido, email,
         coalesce(fecha_registro, TIMESTAMP '2025-10-22 12:00:00') AS fecha_registro,
         coalesce(activo, true) AS activo, coalesce(estado, 'ACTIVO') AS estado, seq
  FROM alta_usuario a
  WHERE NOT EXISTS (SELECT 1 FROM usuario u WHERE {sql_fold('u.username')} = {sql_fold('a.username')}))
SELECT c.*, list_sort(list_filter([
    CASE WHEN username IS NULL THEN 'not_null_username' END,
    CASE WHEN nombre IS NULL THEN 'not_null_nombre' END,
    CASE WHEN apellido IS NULL THEN 'not_null_apellido' END,
    CASE WHEN email IS NULL THEN 'not_null_email' END,
    CASE WHEN length(username) > 60 THEN 'length_username' END,
    CASE WHEN length(nombre) > 100 THEN 'length_nombre' END,
    CASE WHEN length(apellido) > 100 THEN 'length_apellido' END,
    CASE WHEN length(email) > 120 THEN 'length_email' END,
    CASE WHEN estado IS NOT NULL AND {sql_fold('estado')} NOT IN ('activo', 'inactivo') THEN 'check_estado' END,
    CASE WHEN {_shared_with('username')} THEN 'unique_username' END,
    CASE WHEN {_shared_with('email')} THEN 'unique_email' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM c
"""


REGISTRATION_CHECKS = ("not_null_apellido", "not_null_email")


def register_signups(
    spark: SparkSession, folder: str, out: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Register sign-ups one by one in arrival order; a refused one never keeps the others out.

    Accepted users are appended to the users of ``out``, refused sign-ups are
    written to ``alta_usuario_rechazada`` there with what is wrong with them. An
    index of usernames and email addresses stays in ``out`` for later loads.
    Returns every sign-up with its violations and, if accepted, its new id.
    """
    target = _target(spark, folder, out, "register_signups", (USUARIO,))
    users = _t(spark, target, USUARIO.name)
    index = KeyIndex(spark, table_path(target, "claves_usuario"), USUARIO)
    index.extend(users)

    rows = signup_rows(_t(spark, folder, "alta_usuario"), as_of)
    for col in USUARIO.unique:
        taken = index.taken(rows.select("seq", F.lit(col).alias("columna"), F.col(col).alias("valor")))
        rows = rows.join(taken.select("seq", F.lit(True).alias(f"_taken_{col}")), "seq", "left")
        rows = add_value_class(rows, col, f"_class_{col}")
    limits = USUARIO.limits
    checks = [(name, F.col(name.removeprefix("not_null_")).isNull()) for name in REGISTRATION_CHECKS]
    checks += [(f"length_{c}", F.char_length(c) > limits[c]) for c in ("username", "nombre", "apellido", "email")]
    checks.append(("check_estado", ~cons.in_state_domain("estado")))
    checks += [(f"unique_{c}", F.col(f"_taken_{c}").isNotNull()) for c in USUARIO.unique]
    checked = stage(rows.withColumn("_broken", cons.sorted_names(checks)), "checked-signups")

    classes = [f"_class_{c}" for c in USUARIO.unique]
    accepted = accept_in_order(checked.where(F.size("_broken") == 0), "seq", classes)
    ids = assign_ids(accepted, max_id(users, "id_usuario"), "id_usuario", "seq")
    judged = checked.join(ids, "seq", "left")
    late = []
    for col in USUARIO.unique:
        # At most one accepted sign-up holds a value.
        holders = judged.where("id_usuario IS NOT NULL").select(f"_class_{col}", F.col("seq").alias(f"_holder_{col}"))
        judged = judged.join(holders.where(F.col(f"_class_{col}").isNotNull()), f"_class_{col}", "left")
        late.append((f"unique_{col}", F.col(f"_holder_{col}") < F.col("seq")))
    violations = F.array_sort(F.array_union("_broken", cons.sorted_names(late)))
    result = stage(judged.select("seq", *USUARIO.names, violations.alias("violations")), "registered-signups")

    result.where(F.size("violations") > 0).drop("id_usuario").write.mode("append").parquet(
        table_path(target, "alta_usuario_rechazada")
    )
    write_table(result.where(F.size("violations") == 0).select(*USUARIO.names), table_path(target, USUARIO.name), USUARIO, "append")
    index.extend(_t(spark, target, USUARIO.name))
    return result.select("seq", "username", "violations", "id_usuario")


def full_account_build(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    n: int = DEFAULT_USERS,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The whole build in ``out``: empty tables, state catalogue, bulk load, layout, consistency report."""
    out = out or scratch_dir(spark, "full_account_build")
    create_tables(spark, out)
    write_state_catalog(spark, out)
    run_bulk_load(spark, out, n, as_of)
    clustered = table_path(out, "credencial_acceso_ordenada")
    write_layout(_t(spark, out, CREDENCIAL.name), clustered, mode="overwrite")
    read_table(spark, table_path(out, LOG_ERRORES.name), LOG_ERRORES)
    return consistency_of(_t(spark, out, USUARIO.name), read_back(spark, clustered))


# ---------------------------------------------------------------- entry report over shared tables


def accounts_from_customers(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users from customers (id = custkey + 1, generated names) and one credential each.

    The credential's last change is the customer's latest order date. Orders
    are reduced per customer before the join (map-side partial maxima), so a
    customer with a large share of all orders is combined inside each task.
    """
    users = customers.select((F.col("c_custkey") + 1).cast("long").alias("n")).select(
        F.col("n").alias("id_usuario"),
        gen.first_name(F.col("n")).alias("nombre"),
        gen.surname(F.col("n")).alias("apellido"),
    )
    latest = orders.groupBy("o_custkey").agg(F.max("o_orderdate").alias("_last"))
    creds = customers.select("c_custkey").join(latest, customers["c_custkey"] == latest["o_custkey"], "left").select(
        (F.col("c_custkey") + 1).cast("long").alias("usuario_id"),
        (F.col("c_custkey") + 1).cast("long").alias("id_credencial"),
        F.col("_last").cast("timestamp_ntz").alias("ultimo_cambio"),
    )
    return users, creds


def entry_latest_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten latest password changes over accounts adapted from the customer and orders tables."""
    customers = spark.read.parquet(table_path(folder, "customer")).select("c_custkey")
    orders = spark.read.parquet(table_path(folder, "orders")).select("o_custkey", "o_orderdate")
    users, creds = accounts_from_customers(customers, orders)
    return latest_password_changes(users, creds, 10).select("id_usuario", "nombre", "apellido", "ultimo_cambio")


ENTRY_LATEST_CHANGES_SQL = f"""
WITH c AS (
  SELECT c.c_custkey + 1 AS id, max(o.o_orderdate) AS last_order
  FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey GROUP BY c.c_custkey)
SELECT id AS id_usuario, {_FIRST}[(id - 1) % 20 + 1] AS nombre, {_LAST}[(id - 1) % 20 + 1] AS apellido,
       CAST(last_order AS TIMESTAMP) AS ultimo_cambio
FROM c ORDER BY last_order DESC NULLS LAST, id LIMIT 10
"""
