"""Deterministic generation of users and credentials.

Users come from a number series: names cycle through a fixed dictionary of 20
first names and surnames, and every other column is a formula of the number
``n``. Credentials are derived from the user id. Everything is a projection of
``spark.range``, so generation runs in parallel with no shuffle; only skipping
usernames that are already stored needs a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlake.functions.collation import ci_match, fold, is_state
from acctlake.functions.expressions import (
    DEFAULT_AS_OF,
    SECONDS_PER_DAY,
    as_of_literal,
    minus_days,
    password_digest,
    salt_digest,
    state_by_rule,
)
from acctlake.operators.ids import assign_ids, max_id
from acctlake.schema import CREDENCIAL, STATE_ACTIVE, STATE_INACTIVE, USUARIO

# The generator's name dictionary, in its order: entry k pairs first name k
# with surname k (both picked by the same index).
FIRST_NAMES = [
    "Ana", "Juan", "Sol", "Luis", "Lucía", "Marcos", "Elena", "Diego", "Carla", "Sofía",
    "Valentina", "Nicolás", "Martina", "Agustín", "Camila", "Matías", "Florencia", "Tomás", "Paula", "Gabriel",
]
SURNAMES = [
    "Gómez", "Pérez", "Martínez", "Ruiz", "López", "Fernández", "Sánchez", "Vega", "Navarro", "Castro",
    "Silva", "Torres", "Romero", "Molina", "Ramos", "Herrera", "Domínguez", "Gutiérrez", "Cabrera", "Acosta",
]
EMAIL_DOMAIN = "@example.com"


def number_series(spark: SparkSession, n: int) -> DataFrame:
    """Integers 1 to n in column ``n``, split across executors."""
    return spark.range(1, int(n) + 1).withColumnRenamed("id", "n")


def name_dictionary(spark: SparkSession, values: list[str]) -> DataFrame:
    """Inline table of (1-based id, value)."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "id long, value string")


def state_catalog(spark: SparkSession) -> DataFrame:
    """The two-row state catalogue."""
    return spark.createDataFrame([(1, STATE_ACTIVE), (2, STATE_INACTIVE)], "id_estado long, nombre_estado string")


def cyclic_index(n: Column, size: int) -> Column:
    """``(n - 1) % size + 1``: the dictionary entry for number ``n``."""
    return (n - 1) % size + 1


def pick(values: list[str], index: Column) -> Column:
    """Entry ``index`` (1-based) of a literal list, evaluated inside code generation."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int"))


def first_name(n: Column) -> Column:
    return pick(FIRST_NAMES, cyclic_index(n, len(FIRST_NAMES)))


def surname(n: Column) -> Column:
    return pick(SURNAMES, cyclic_index(n, len(SURNAMES)))


def user_rows(series: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, n_col: str = "n") -> DataFrame:
    """One generated user per number, with ``id_usuario = n`` and the column ``n`` kept."""
    n = F.col(n_col)
    nombre = first_name(n)
    apellido = surname(n)
    username = F.concat(F.lower(nombre), F.lit("."), F.lower(apellido), F.lit("."), n.cast("string"))
    return series.select(
        n.cast("long").alias("n"),
        n.cast("long").alias("id_usuario"),
        F.lit(False).alias("eliminado"),
        username.alias("username"),
        nombre.alias("nombre"),
        apellido.alias("apellido"),
        F.concat(username, F.lit(EMAIL_DOMAIN)).alias("email"),
        minus_days(as_of_literal(as_of), n % 730).alias("fecha_registro"),
        (n % 5 != 0).alias("activo"),
        state_by_rule(n).alias("estado"),
    )


def not_stored(candidates: DataFrame, stored_users: DataFrame) -> DataFrame:
    """Candidates whose username equals no stored username ignoring case and accents.

    The anti-join is a hash join on a plain folded key, with the exact collated
    comparison as its filter; stored usernames are reduced to distinct
    spellings first, so a username repeated by many stored rows is matched once.
    """
    stored = (
        stored_users.select(F.col("username").alias("_su"))
        .where(F.col("_su").isNotNull())
        .distinct()
        .withColumn("_sf", fold("_su"))
    )
    keyed = candidates.withColumn("_cf", fold("username"))
    matched = (F.col("_cf") == F.col("_sf")) & ci_match("username", "_su")
    return keyed.join(stored, matched, "left_anti").drop("_cf")


def generate_users(
    spark: SparkSession,
    stored_users: DataFrame,
    n: int = 100000,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Users 1..n as of a time, leaving out usernames already stored."""
    rows = not_stored(user_rows(number_series(spark, n), as_of), stored_users)
    return rows.select(*USUARIO.names)


def credential_columns(ids: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Credential values derived from ``id`` and the user's ``inactive`` flag."""
    uid = F.col("id")
    midnight = F.unix_date(F.to_date(as_of_literal(as_of))).cast("long") * SECONDS_PER_DAY
    login_epoch = midnight - (uid % 365) * SECONDS_PER_DAY + uid % SECONDS_PER_DAY
    return ids.select(
        "*",
        F.lit(False).alias("eliminado"),
        uid.alias("usuario_id"),
        F.when(F.col("inactive") | (uid % 5 == 0), F.lit(STATE_INACTIVE)).otherwise(F.lit(STATE_ACTIVE)).alias("estado"),
        F.timestamp_seconds(login_epoch).alias("ultima_sesion"),
        password_digest(uid).alias("hash_password"),
        salt_digest(uid).alias("salt"),
        minus_days(as_of_literal(as_of), uid % 180).alias("ultimo_cambio"),
        (uid % 20 == 0).alias("requiere_reset"),
    )


def users_lacking_credential(users: DataFrame, creds: DataFrame) -> DataFrame:
    """Distinct users (``id``, ``inactive``) that no credential names as owner."""
    owners = creds.select(F.col("usuario_id").alias("id"))
    return (
        users.select(F.col("id_usuario").alias("id"), is_state("estado", STATE_INACTIVE).alias("inactive"))
        .distinct()
        .join(owners, "id", "left_anti")
    )


def generate_credentials(
    users: DataFrame,
    creds: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    base_id: int | None = None,
) -> DataFrame:
    """One credential per user lacking one; ids continue above the stored maximum in user-id order."""
    lacking = users_lacking_credential(users, creds)
    base = max_id(creds, "id_credencial") if base_id is None else base_id
    with_ids = assign_ids(lacking, base, "id_credencial", "id")
    return credential_columns(with_ids, as_of).select(*CREDENCIAL.names)


def assign_cyclic(df: DataFrame, dictionary: DataFrame, n_col: str, value_col: str) -> DataFrame:
    """Attach dictionary entry ``(n - 1) % size + 1`` to each row as ``value_col``.

    ``dictionary`` holds (1-based ``id``, ``value``) rows; it is a fixed list
    of names, so broadcasting it is bounded by construction. Its size is read
    once from the dictionary itself.
    """
    size = dictionary.count()
    keyed = df.withColumn("_entry", cyclic_index(F.col(n_col), size).cast("long"))
    entries = dictionary.select(F.col("id").alias("_entry"), F.col("value").alias(value_col))
    return keyed.join(F.broadcast(entries), "_entry", "left").drop("_entry")
