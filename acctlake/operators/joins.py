"""Joins between users and credentials, anti-joins and the reset queries.

Stored users may contain exact repeated rows; every join first keeps one row
per ``id_usuario``. That aggregation hash-partitions users on the id, so the
following join on ``id_usuario = usuario_id`` only shuffles the credential
side. Neither side is forced into a broadcast: both grow with the data, and
adaptive execution switches to a broadcast join only when a side turns out
small at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.functions.expressions import instant_literal

USER_COLUMNS = ["id_usuario", "eliminado", "username", "nombre", "apellido", "email", "fecha_registro", "activo", "estado"]


def distinct_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key value, for tables whose rows with an equal key are exact copies.

    Partitioning on the key first turns the de-duplication into a hash
    aggregation inside each partition (``dropDuplicates`` on a key would sort,
    since it keeps string columns in its buffers), and leaves the result
    partitioned for a following join or grouping on the same key.
    """
    return df.repartition(*keys).distinct()


def distinct_users(users: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per ``id_usuario`` (repeated rows are exact copies)."""
    picked = users if cols is None else users.select(*dict.fromkeys(["id_usuario", *cols]))
    return distinct_by_key(picked, "id_usuario")


def user_credentials(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Inner join ``id_usuario = usuario_id``; the two state and soft-delete columns kept apart."""
    u = distinct_users(users).withColumnsRenamed({"estado": "estado_usuario", "eliminado": "eliminado_usuario"})
    c = creds.withColumnsRenamed({"estado": "estado_credencial", "eliminado": "eliminado_credencial"})
    joined = u.join(c, u["id_usuario"] == c["usuario_id"], "inner")
    return joined.select(
        "id_usuario", "eliminado_usuario", "username", "nombre", "apellido", "email", "fecha_registro",
        "activo", "estado_usuario", "id_credencial", "eliminado_credencial", "usuario_id", "estado_credencial",
        "ultima_sesion", "hash_password", "salt", "ultimo_cambio", "requiere_reset",
    )


def joined_pairs(users: DataFrame, creds: DataFrame, user_cols: list[str], cred_cols: list[str]) -> DataFrame:
    """Pairs with ``id_usuario = usuario_id`` carrying only the needed columns."""
    u = distinct_users(users, user_cols)
    c = creds.select(*dict.fromkeys(["usuario_id", *cred_cols]))
    return u.join(c, u["id_usuario"] == c["usuario_id"], "inner")


def filter_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range filter; NULL never matches. Typed literals keep the filter pushed down."""
    return df.where(F.col(col).between(lo, hi))


def logins_between(users: DataFrame, creds: DataFrame, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Names and last-login times of credentials whose last login lies in [lo, hi] (UTC)."""
    in_range = filter_between(creds, "ultima_sesion", instant_literal(lo), instant_literal(hi))
    # Only users with a login in the range are de-duplicated.
    users = users.join(in_range.select(F.col("usuario_id").alias("id_usuario")), "id_usuario", "left_semi")
    pairs = joined_pairs(users, in_range, ["nombre", "apellido"], ["id_credencial", "ultima_sesion"])
    return pairs.select("id_credencial", "nombre", "apellido", "ultima_sesion")


def missing_rows(source: DataFrame, target: DataFrame, source_key, target_key) -> DataFrame:
    """Rows of ``source`` with no match in ``target`` (the idempotent-load anti-join)."""
    return source.join(target, source_key == target_key, "left_anti")


def users_without_credential(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Distinct stored users that no credential names as owner."""
    ids = users.select("id_usuario").distinct()
    owners = creds.select(F.col("usuario_id").alias("id_usuario"))
    return ids.join(owners, "id_usuario", "left_anti")


def orphan_credentials(creds: DataFrame, users: DataFrame) -> DataFrame:
    """Credentials whose owner id matches no stored user."""
    ids = users.select(F.col("id_usuario").alias("usuario_id"))
    return creds.select("id_credencial", "usuario_id").join(ids, "usuario_id", "left_anti").select(
        "id_credencial", "usuario_id"
    )


_RESET_COLUMNS = ["id_usuario", "id_credencial", "username", "email", "requiere_reset", "ultimo_cambio"]


def users_requiring_reset(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Every joined pair of a user with at least one credential flagged for reset."""
    flagged = creds.where(F.col("requiere_reset")).select(F.col("usuario_id").alias("_flagged")).distinct()
    pairs = joined_pairs(users, creds, ["username", "email"], ["id_credencial", "requiere_reset", "ultimo_cambio"])
    return pairs.join(flagged, pairs["id_usuario"] == flagged["_flagged"], "left_semi").select(*_RESET_COLUMNS)


def users_if_any_reset(users: DataFrame, creds: DataFrame) -> DataFrame:
    """The reset query as written: all joined pairs if any credential is flagged, else none.

    The condition is an uncorrelated EXISTS, planned as a one-row subquery that
    stops at the first flagged credential.
    """
    flagged = creds.where(F.col("requiere_reset")).select(F.lit(1).alias("_one"))
    pairs = joined_pairs(users, creds, ["username", "email"], ["id_credencial", "requiere_reset", "ultimo_cambio"])
    return pairs.where(flagged.exists()).select(*_RESET_COLUMNS)


def with_user_state(creds: DataFrame, users: DataFrame) -> DataFrame:
    """Each credential with its owner's stored state, NULL when the owner is missing."""
    owners = distinct_users(users, ["estado"]).select(
        F.col("id_usuario").alias("usuario_id"), F.col("estado").alias("estado_usuario")
    )
    return creds.select("id_credencial", "usuario_id", F.col("estado").alias("estado_credencial")).join(
        owners, "usuario_id", "left"
    ).select("id_credencial", "usuario_id", "estado_credencial", "estado_usuario")


def reset_status(users: DataFrame, creds: DataFrame, user_id: int | None = None) -> DataFrame:
    """The reset-status view: every joined pair with its reset flag, optionally for one user."""
    if user_id is not None:
        users = users.where(F.col("id_usuario") == F.lit(user_id))
        creds = creds.where(F.col("usuario_id") == F.lit(user_id))
    pairs = joined_pairs(users, creds, ["nombre", "apellido", "email"], ["requiere_reset"])
    return pairs.select("id_usuario", "nombre", "apellido", "email", "requiere_reset")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Positional union keeping duplicates; column names come from the first input."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.union(df)
    return out
