"""Stored users that are one account under several spellings of its username or email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.functions.collation import ci, ci_match, fold
from acctlake.operators.components import connected_components
from acctlake.operators.joins import distinct_by_key


def _links(users: DataFrame, col: str) -> DataFrame:
    """Ties every user to the smallest id whose ``col`` is equal ignoring case and accents.

    Users are first counted per plain spelling, so a value that many users
    hold costs one row. Grouping on the folded key before the collated value
    leaves the costly comparison to spellings that fold alike.
    """
    spellings = (
        users.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.min("id_usuario").alias("_least"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_f", fold(col))
    )
    shared = (
        spellings.groupBy("_f", ci(col).alias("_k"))
        .agg(F.min("_least").alias("dst"), F.sum("_n").alias("_n"), F.min(col).alias("_spelling"))
        .where(F.col("_n") > 1)
        .select(F.col("_f").alias("_g"), "dst", "_spelling")
    )
    tied = spellings.join(shared, (F.col("_f") == F.col("_g")) & ci_match(col, "_spelling")).select(col, "dst")
    return users.join(tied, col).select(F.col("id_usuario").alias("src"), "dst")


def duplicate_account_groups(users: DataFrame) -> DataFrame:
    """Users linked by an equal username or email, directly or through others, with the smallest id of their group."""
    rows = distinct_by_key(users.select("id_usuario", "username", "email"), "id_usuario")
    members = connected_components(_links(rows, "username").union(_links(rows, "email")))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("usuarios"))
    return members.join(sizes, "component").select(
        F.col("node").alias("id_usuario"), F.col("component").alias("keep_id"), "usuarios"
    )


def merge_accounts(users: DataFrame, creds: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Users and credentials after each group of :func:`duplicate_account_groups` became its smallest user.

    Credentials of removed users pass to the one that stays. Of those that then
    share an owner, the one with the smallest id stays; credentials without a
    stored user are treated alike.
    """
    removed = groups.where(F.col("id_usuario") != F.col("keep_id"))
    kept = distinct_by_key(users, "id_usuario").join(removed.select("id_usuario"), "id_usuario", "left_anti")
    owner = removed.select(F.col("id_usuario").alias("usuario_id"), "keep_id")
    passed = creds.join(owner, "usuario_id", "left").withColumn("usuario_id", F.coalesce("keep_id", "usuario_id"))
    first = passed.groupBy("usuario_id").agg(F.min("id_credencial").alias("id_credencial"))
    return kept.select(users.columns), passed.join(first, ["usuario_id", "id_credencial"], "left_semi").select(creds.columns)
