"""The state rule between users and credentials, applied to whole batches.

Rule: an ``INACTIVO`` user never has an ``ACTIVO`` credential. Inserted
credentials are corrected, updates that would break it are rejected, and a
user's deactivation propagates to its credentials while reactivation does not.
The per-row parent lookup of a trigger becomes one join per batch against the
ids of inactive users, a set far smaller than the users table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import is_state, same_ci
from acctlake.operators.joins import distinct_by_key
from acctlake.schema import CREDENCIAL, STATE_ACTIVE, STATE_INACTIVE


def inactive_user_ids(users: DataFrame, id_col: str = "usuario_id") -> DataFrame:
    """Distinct ids of users whose state is INACTIVO ignoring case and accents."""
    return users.where(is_state("estado", STATE_INACTIVE)).select(F.col("id_usuario").alias(id_col)).distinct()


def mark_inactive_owner(creds: DataFrame, users: DataFrame, flag: str = "_owner_inactive") -> DataFrame:
    """Add boolean ``flag``: the credential's owner exists and is INACTIVO."""
    inactive = inactive_user_ids(users).withColumn(flag, F.lit(True))
    return creds.join(inactive, "usuario_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def illegal_activations(creds: DataFrame, users: DataFrame) -> DataFrame:
    """ACTIVO credentials of INACTIVO users (the update rule rejects them)."""
    active = creds.where(is_state("estado", STATE_ACTIVE)).select("id_credencial", "usuario_id")
    return active.join(inactive_user_ids(users), "usuario_id", "left_semi").select("id_credencial", "usuario_id")


def coerce_credential_state(new_creds: DataFrame, users: DataFrame) -> DataFrame:
    """Before insert: an ACTIVO credential of an INACTIVO user becomes INACTIVO; others unchanged."""
    marked = mark_inactive_owner(new_creds, users)
    fixed = F.when(F.col("_owner_inactive") & is_state("estado", STATE_ACTIVE), F.lit(STATE_INACTIVE)).otherwise(
        F.col("estado")
    )
    return marked.withColumn("estado", fixed).drop("_owner_inactive")


def repair_credential_states(creds: DataFrame, users: DataFrame) -> DataFrame:
    """Enforce the rule on stored credentials; idempotent, orphans untouched."""
    return coerce_credential_state(creds, users).select(*CREDENCIAL.names)


def state_changed(old: str, new: str):
    """Collated NULL-safe difference: NULL differs from any value but not from NULL."""
    return ~same_ci(old, new)


def propagate_user_state(old_users: DataFrame, new_users: DataFrame, creds: DataFrame) -> DataFrame:
    """After update: credentials of users whose state changed to INACTIVO, before and after."""
    old = distinct_by_key(old_users.select("id_usuario", F.col("estado").alias("_old")), "id_usuario")
    new = distinct_by_key(new_users.select("id_usuario", F.col("estado").alias("_new")), "id_usuario")
    became_inactive = (
        old.join(new, "id_usuario")
        .where(state_changed("_old", "_new") & is_state("_new", STATE_INACTIVE))
        .select(F.col("id_usuario").alias("usuario_id"))
    )
    return creds.join(became_inactive, "usuario_id", "left_semi").select(
        "id_credencial", "usuario_id", F.col("estado").alias("estado_antes"), F.lit(STATE_INACTIVE).alias("estado_despues")
    )
