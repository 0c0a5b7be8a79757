"""Cascading deletes and key changes between users and credentials.

The credential's owner key cascades on delete and on update. Both are anti- or
left joins against the (small) table of requested ids; nothing is chained and
nothing is written before the new key set is known to be unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.schema import CREDENCIAL, USUARIO


def cascade_delete(users: DataFrame, creds: DataFrame, deletions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Removed ids, the users without the deleted ones and the credentials without theirs."""
    ids = deletions.select("id_usuario").distinct()
    removed_users = users.select("id_usuario").join(ids, "id_usuario", "left_semi").distinct().select(
        F.lit(USUARIO.name).alias("table_name"), F.col("id_usuario").alias("row_id"), F.col("id_usuario").alias("usuario_id")
    )
    owner_ids = ids.withColumnRenamed("id_usuario", "usuario_id")
    removed_creds = creds.join(owner_ids, "usuario_id", "left_semi").select(
        F.lit(CREDENCIAL.name).alias("table_name"), F.col("id_credencial").alias("row_id"), "usuario_id"
    )
    kept_users = users.join(ids, "id_usuario", "left_anti").select(*USUARIO.names)
    kept_creds = creds.join(owner_ids, "usuario_id", "left_anti").select(*CREDENCIAL.names)
    return removed_users.unionByName(removed_creds), kept_users, kept_creds


def rekey_plan(users: DataFrame, id_map: DataFrame) -> DataFrame:
    """Per distinct stored user: old id, id after the change, conflict and duplicate flags.

    An old id mapped to two different new ids is a conflict and keeps its id.
    All other mappings apply at once (not chained). ``duplicate`` is true when
    the id after the change is held by more than one distinct user.
    """
    per_old = id_map.groupBy("old_id").agg(
        F.countDistinct("new_id").alias("_targets"), F.min("new_id").alias("_target")
    )
    ids = users.select(F.col("id_usuario").alias("old_id")).distinct()
    planned = ids.join(per_old, "old_id", "left")
    conflict = F.coalesce(F.col("_targets") > 1, F.lit(False))
    planned = planned.select(
        "old_id",
        F.when(~conflict & F.col("_target").isNotNull(), F.col("_target")).otherwise(F.col("old_id")).alias("new_id"),
        conflict.alias("conflict"),
    )
    taken = (
        planned.groupBy("new_id")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .select("new_id", F.lit(True).alias("duplicate"))
    )
    return planned.join(taken, "new_id", "left").select(
        "old_id", "new_id", "conflict", F.coalesce(F.col("duplicate"), F.lit(False)).alias("duplicate")
    )


def apply_rekey(users: DataFrame, creds: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users with their new ids and credentials whose owner id follows."""
    moves = plan.where(F.col("old_id") != F.col("new_id")).select("old_id", "new_id")
    new_users = (
        users.join(moves.withColumnRenamed("old_id", "id_usuario"), "id_usuario", "left")
        .withColumn("id_usuario", F.coalesce(F.col("new_id"), F.col("id_usuario")))
        .select(*USUARIO.names)
    )
    new_creds = (
        creds.join(moves.withColumnRenamed("old_id", "usuario_id"), "usuario_id", "left")
        .withColumn("usuario_id", F.coalesce(F.col("new_id"), F.col("usuario_id")))
        .select(*CREDENCIAL.names)
    )
    return new_users, new_creds
