"""Key lookups, surname search, restricted views and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import ci_equals
from acctlake.operators.aggregates import any_blank
from acctlake.operators.joins import distinct_users, joined_pairs
from acctlake.schema import CREDENCIAL, USUARIO

PUBLIC_USER_COLUMNS = ["id_usuario", "username", "nombre", "apellido", "email", "activo"]
SAFE_CREDENTIAL_COLUMNS = ["usuario_id", "estado", "ultima_sesion", "ultimo_cambio", "requiere_reset"]


def lookup_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Equality lookup; the predicate reaches the Parquet scan."""
    return df.where(F.col(key) == F.lit(value))


def lookup_by_keys(df: DataFrame, key: str, values: list) -> DataFrame:
    """``IN``-list lookup; repeated list entries add nothing."""
    return df.where(F.col(key).isin(sorted(set(values))))


def credential_by_user(creds: DataFrame, user_id: int) -> DataFrame:
    return lookup_by_key(creds, "usuario_id", user_id).select(*CREDENCIAL.names)


def users_by_ids(users: DataFrame, ids: list[int]) -> DataFrame:
    return lookup_by_keys(users, "id_usuario", ids).select(*USUARIO.names)


def filter_blank(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where any listed column is NULL or ``''``."""
    return df.where(any_blank(cols))


def blank_name_users(users: DataFrame) -> DataFrame:
    return filter_blank(distinct_users(users, ["nombre", "apellido"]), ["nombre", "apellido"]).select(
        "id_usuario", "nombre", "apellido"
    )


def find_by_surname(users: DataFrame, surname: str) -> DataFrame:
    """Users whose surname equals ``surname`` ignoring case and accents (spaces count)."""
    return users.where(ci_equals("apellido", surname)).select(*USUARIO.names)


def public_users(users: DataFrame) -> DataFrame:
    """The public user view: no soft-delete flag, registration time or state. No filter."""
    return users.select(*PUBLIC_USER_COLUMNS)


def safe_credentials(creds: DataFrame) -> DataFrame:
    """The non-sensitive credential view: no hash and no salt. No filter."""
    return creds.select(*SAFE_CREDENTIAL_COLUMNS)


def latest_password_changes(users: DataFrame, creds: DataFrame, k: int = 10) -> DataFrame:
    """The k newest password changes, NULLs last, ties by user id then credential id.

    ``orderBy`` next to ``limit`` plans as a top-k (TakeOrderedAndProject):
    each task keeps k rows and no full sort happens. Names are fetched for the
    k changes only.
    """
    newest = [F.col("ultimo_cambio").desc_nulls_last(), F.col("id_usuario").asc(), F.col("id_credencial").asc()]
    changes = creds.select(F.col("usuario_id").alias("id_usuario"), "id_credencial", "ultimo_cambio")
    top = changes.join(users.select("id_usuario"), "id_usuario", "left_semi").orderBy(*newest).limit(k)
    # k rows, so safe to broadcast.
    names = users.select("id_usuario", "nombre", "apellido").join(
        F.broadcast(top.select("id_usuario")), "id_usuario", "left_semi"
    ).distinct()
    return (
        F.broadcast(top).join(names, "id_usuario")
        .select("id_usuario", "id_credencial", "nombre", "apellido", "ultimo_cambio")
        .orderBy(*newest)
        .limit(k)
    )


def recent_errors(log: DataFrame, procedure: str, k: int = 5) -> DataFrame:
    """The k newest log rows (largest ``id_log``) of one procedure, all columns verbatim."""
    return log.where(ci_equals("procedimiento", procedure)).orderBy(F.col("id_log").desc()).limit(k)
